WITH sizes (table_name, source_rows) AS (
    SELECT 'customer_accounts', count(*) FROM customer_accounts
    UNION ALL SELECT 'account_transactions', count(*) FROM account_transactions
    UNION ALL SELECT 'risk_flags', count(*) FROM risk_flags
    UNION ALL SELECT 'monthly_summaries', count(*) FROM monthly_summaries
), histories AS (
    SELECT table_name, source_rows, count(record_key) AS versions, count(DISTINCT record_key) AS ids
    FROM sizes LEFT JOIN $version_times ON table_name = _source_query
    GROUP BY ALL
)
SELECT 'bronze' AS layer, table_name, source_rows, versions AS rows_written,
       NULL::BOOLEAN AS check_passed
FROM histories
UNION ALL SELECT 'silver', table_name, NULL, ids, NULL FROM histories
UNION ALL SELECT 'gold', table_name, NULL, row_count, passed FROM $gold_checks
