SELECT flag_id, customer_id, severity, _ingested_at
FROM $flag_versions
WHERE _is_current AND resolved = 0
