SELECT t.*, _ingested_at AS ingested_at
FROM $transactions t JOIN $transaction_versions USING (transaction_id)
WHERE _is_current
