-- Every raw value of every current row, as text.
WITH objects (table_name, record_key, extracted_at, object) AS (
    SELECT 'customer_accounts', account_id, extracted_at, to_json(r) FROM $account_rows r
    UNION ALL
    SELECT 'account_transactions', transaction_id, extracted_at, to_json(r) FROM $transaction_rows r
    UNION ALL
    SELECT 'risk_flags', flag_id, extracted_at, to_json(r) FROM $flag_rows r
    UNION ALL
    SELECT 'monthly_summaries', summary_id, extracted_at, to_json(r) FROM $summary_rows r
), latest AS (
    SELECT table_name, record_key, arg_max(object, extracted_at) AS object FROM objects GROUP BY ALL
)
SELECT table_name, record_key, column_name, object ->> column_name AS cell
FROM latest
JOIN (SELECT source_name, unnest(names) AS column_name FROM $declared_columns)
    ON source_name = table_name
