SELECT f.* EXCLUDE (score), _ingested_at AS ingested_at
FROM $flags f JOIN $flag_versions USING (flag_id)
WHERE _is_current
