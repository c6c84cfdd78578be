SELECT a.*, _ingested_at AS ingested_at
FROM $accounts a JOIN $account_versions USING (account_id)
WHERE _is_current
