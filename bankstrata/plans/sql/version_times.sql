-- The deliveries that start a version: a key's first, and each that differs from the one before.
WITH starts AS (
    SELECT * FROM $delivered_contents
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY table_name, record_key ORDER BY extracted_at)
)
SELECT record_key, extracted_at AS _ingested_at, table_name AS _source_query,
       extracted_at = max(extracted_at) OVER (PARTITION BY table_name, record_key) AS _is_current
FROM starts
