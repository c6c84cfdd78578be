SELECT account_id, _ingested_at, _is_current FROM $account_versions
