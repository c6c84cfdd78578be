-- The size and control total of each of the ten layer tables.
WITH versions AS (
    SELECT table_name, size, _is_current FROM $control_values c JOIN $version_times v
    ON (table_name, c.record_key, extracted_at) = (_source_query, v.record_key, _ingested_at)
)
SELECT 'bronze.' || table_name AS qualified_name, count(*) AS row_count,
       count(*) FILTER (_is_current) AS current_rows, sum(size) AS control_total
FROM versions GROUP BY table_name
UNION ALL
SELECT 'silver.' || table_name, count(*), NULL, sum(if(table_name = 'risk_flags', sign(size), size))
FROM versions WHERE _is_current GROUP BY table_name
UNION ALL
SELECT 'gold.risk_features', count(*), NULL, sum(total_spend_90d) FROM $gold_risk_features
UNION ALL
SELECT 'gold.analytics_monthly', count(*), NULL, sum(total_transaction_volume)
FROM $gold_analytics_monthly
