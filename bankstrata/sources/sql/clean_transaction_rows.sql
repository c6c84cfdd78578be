-- Every distinct transaction row, cleaned, with the time at which the next one replaced it.
SELECT transaction_id,
       coalesce(account_id, 'unknown') AS account_id,
       CASE WHEN regexp_matches(transaction_date, '^\d{4}-\d\d-\d\d') AND transaction_date >= '0001'
            THEN try_cast(left(transaction_date, 10) AS DATE) END AS transaction_date,
       coalesce(amount, 0) AS amount,
       coalesce(transaction_type, 'unknown') AS transaction_type,
       coalesce(merchant_category, 'unknown') AS merchant_category,
       coalesce(status, 'unknown') AS status,
       coalesce(reference_code, 'unknown') AS reference_code,
       extracted_at,
       lead(extracted_at) OVER (PARTITION BY transaction_id ORDER BY extracted_at) AS replaced_at
FROM $transaction_rows
