-- Every distinct delivered row with its period and the size of its controlled value.
WITH delivered (table_name, record_key, extracted_at, dated, summed) AS (
    SELECT 'customer_accounts', account_id, extracted_at, open_date, balance FROM $account_rows
    UNION ALL SELECT 'account_transactions', transaction_id, extracted_at, transaction_date, amount
    FROM $transaction_rows
    UNION ALL SELECT 'risk_flags', flag_id, extracted_at, flag_date, resolved FROM $flag_rows
    UNION ALL SELECT 'monthly_summaries', summary_id, extracted_at, month_year, total_debits
    FROM $summary_rows
)
SELECT table_name, record_key, extracted_at, coalesce(left(dated, 7), 'unknown') AS period,
       coalesce(abs(summed), 0) AS size
FROM delivered
