-- The polls without their run keys, whose spelling SQL cannot state.
WITH polls AS (
    SELECT * FROM unnest(['2025-06-29 06:00:00', '2025-06-29 06:15:00',
                          '2025-06-30 06:00:00', '2025-06-30 06:15:00']::TIMESTAMP[])
        AS p (polled_at)
), states AS (
    SELECT polled_at, table_name, record_key, arg_max(content, extracted_at) AS content
    FROM polls JOIN $delivered_contents ON extracted_at <= polled_at
    GROUP BY ALL
), fingerprints AS (
    SELECT polled_at, table_name, count(record_key) AS row_count,
           list([record_key, content] ORDER BY record_key DESC)[:100] AS recent
    FROM (SELECT polled_at, source_name AS table_name FROM polls, $declared_columns)
    LEFT JOIN states USING (polled_at, table_name)
    GROUP BY ALL
), compared AS (
    SELECT polled_at, table_name, row_count,
           (row_count, recent) IS DISTINCT FROM
               lag((row_count, recent)) OVER (PARTITION BY table_name ORDER BY polled_at) AS changed
    FROM fingerprints
)
SELECT *, CASE WHEN bool_or(changed) OVER (PARTITION BY polled_at)
               THEN 'run' ELSE 'skip' END AS decision
FROM compared
