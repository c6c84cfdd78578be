WITH holders AS (
    SELECT account_id, customer_id FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extracted_at DESC) = 1
)
SELECT transaction_id, t.extracted_at, account_id, h.customer_id, amount
FROM $transaction_rows t JOIN holders h USING (account_id)
WHERE amount < 0 AND EXISTS (
    SELECT 1 FROM risk_flags f
    WHERE f.customer_id = h.customer_id AND flag_type = 'fraud_watch' AND coalesce(resolved, 0) = 0
        AND t.extracted_at BETWEEN f.extracted_at AND f.extracted_at + INTERVAL 7 DAY)
