-- The flag history without its hashes, whose spelling SQL cannot state.
SELECT * EXCLUDE (extracted_at, record_key)
FROM $flag_rows JOIN $version_times ON flag_id = record_key AND extracted_at = _ingested_at
WHERE _source_query = 'risk_flags'
