WITH punctual AS (SELECT * FROM account_transactions WHERE day(extracted_at) NOT IN (10, 11, 12)),
first_run AS (
    WITH account_transactions AS (SELECT * FROM punctual)
    SELECT transaction_id, _ingested_at, false AS backfilled FROM $transaction_versions
)
SELECT * EXCLUDE (_source_query) REPLACE (coalesce(backfilled, true) AS backfilled)
FROM $transaction_versions LEFT JOIN first_run USING (transaction_id, _ingested_at)
