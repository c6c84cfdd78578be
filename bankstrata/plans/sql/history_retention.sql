SELECT transaction_id, _ingested_at, status, amount, _is_current
FROM $transaction_versions
QUALIFY _is_current
    OR lead(_ingested_at) OVER (PARTITION BY transaction_id ORDER BY _ingested_at) >= '2025-01-01'
