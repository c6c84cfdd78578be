SELECT * EXCLUDE (extracted_at), extracted_at AS _ingested_at, 'risk_flags' AS _source_query
FROM risk_flags
