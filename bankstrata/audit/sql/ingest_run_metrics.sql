WITH deliveries (table_name, extracted_at) AS (
    SELECT 'customer_accounts', extracted_at FROM customer_accounts
    UNION ALL SELECT 'account_transactions', extracted_at FROM account_transactions
    UNION ALL SELECT 'risk_flags', extracted_at FROM risk_flags
    UNION ALL SELECT 'monthly_summaries', extracted_at FROM monthly_summaries
), compared AS (
    SELECT *, lag(content) OVER (PARTITION BY table_name, record_key ORDER BY extracted_at) AS old
    FROM $delivered_contents
)
SELECT table_name, extracted_at, source_rows,
       count(*) FILTER (old IS NULL) AS new_rows,
       count(*) FILTER (old <> content) AS changed_rows,
       count(*) FILTER (old = content) AS unchanged_rows,
       source_rows - count(*) AS repeated_rows,
       new_rows + changed_rows AS inserted_rows
FROM (SELECT *, count(*) AS source_rows FROM deliveries GROUP BY ALL)
JOIN compared USING (table_name, extracted_at)
GROUP BY table_name, extracted_at, source_rows
