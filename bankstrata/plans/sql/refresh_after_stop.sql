WITH later AS $full_refresh,
early_accounts AS (SELECT * FROM customer_accounts WHERE extracted_at < '2025-06-01'),
early_transactions AS (SELECT * FROM account_transactions WHERE extracted_at < '2025-06-01'),
early_flags AS (SELECT * FROM risk_flags WHERE extracted_at < '2025-06-01'),
early_summaries AS (SELECT * FROM monthly_summaries WHERE extracted_at < '2025-06-01'),
earlier AS (
    WITH customer_accounts AS (SELECT * FROM early_accounts),
         account_transactions AS (SELECT * FROM early_transactions),
         risk_flags AS (SELECT * FROM early_flags),
         monthly_summaries AS (SELECT * FROM early_summaries)
    SELECT * FROM $full_refresh
)
SELECT l.layer, l.table_name, e.rows_written AS rows_before, l.rows_written AS rows_after,
       s.rows_written AS current_rows
FROM later l
JOIN earlier e USING (layer, table_name)
LEFT JOIN later s ON l.layer = 'bronze' AND s.layer = 'silver' AND s.table_name = l.table_name
