-- The fingerprints without their checksums, whose spelling SQL cannot state.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY record_key DESC) AS place
    FROM (SELECT DISTINCT table_name, record_key FROM $delivered_contents)
)
SELECT source_name AS table_name, count(record_key) AS row_count, max(record_key) AS highest_key,
       min(record_key) FILTER (place <= 100) AS lowest_recent_key
FROM $declared_columns LEFT JOIN ranked ON source_name = ranked.table_name
GROUP BY source_name
