-- Every distinct summary row, cleaned, with the time at which the next one replaced it.
SELECT summary_id,
       coalesce(account_id, 'unknown') AS account_id,
       coalesce(month_year, 'unknown') AS month_year,
       coalesce(total_credits, 0) AS total_credits,
       coalesce(total_debits, 0) AS total_debits,
       coalesce(avg_balance, 0) AS avg_balance,
       coalesce(transaction_count, 0) AS transaction_count,
       coalesce(flagged_count, 0) AS flagged_count,
       extracted_at,
       lead(extracted_at) OVER (PARTITION BY summary_id ORDER BY extracted_at) AS replaced_at
FROM $summary_rows
