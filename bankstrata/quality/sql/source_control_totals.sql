WITH sides (side, until) AS (
    VALUES ('source', TIMESTAMP '2025-07-01 06:00:00'), ('stored', '2025-06-30 23:59:59.999999')
), latest AS (
    SELECT * FROM $control_values JOIN sides ON extracted_at <= until
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY side, table_name, record_key)
)
SELECT table_name, period,
       count(*) FILTER (side = 'source') AS source_rows,
       count(*) FILTER (side = 'stored') AS stored_rows,
       coalesce(sum(size) FILTER (side = 'source'), 0) AS source_total,
       coalesce(sum(size) FILTER (side = 'stored'), 0) AS stored_total,
       source_rows = stored_rows AND abs(source_total - stored_total) < 0.005 AS agrees
FROM latest GROUP BY table_name, period
