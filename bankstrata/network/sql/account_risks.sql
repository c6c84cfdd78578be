SELECT account_id, max_open_severity AS risk
FROM $accounts JOIN $stream_open_flags USING (customer_id)
WHERE customer_id <> 'unknown'
