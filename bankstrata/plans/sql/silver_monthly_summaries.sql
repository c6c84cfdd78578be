SELECT s.*, _ingested_at AS ingested_at
FROM $summaries s JOIN $summary_versions USING (summary_id)
WHERE _is_current
