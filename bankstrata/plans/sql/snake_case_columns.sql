SELECT * RENAME (
    _ingested_at AS ingested_at, _source_query AS source_query, _is_current AS is_current)
FROM $flag_versions
WHERE _is_current
