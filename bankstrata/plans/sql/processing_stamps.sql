SELECT *, '1.0.0' AS _pipeline_version, TIMESTAMP '2025-07-01 06:00:00' AS _processed_at
FROM $summaries
