-- The key ranges without their checksums, whose spelling SQL cannot state.
WITH states AS (
    SELECT table_name, record_key, arg_max(content, extracted_at) AS new,
           arg_max(content, extracted_at) FILTER (extracted_at < '2025-07-01') AS old
    FROM $delivered_contents GROUP BY ALL
)
SELECT table_name, left(record_key, -2) AS key_range, count(old) AS rows_before,
       count(*) AS rows_after, bool_or(old IS DISTINCT FROM new) AS changed
FROM states
GROUP BY ALL
