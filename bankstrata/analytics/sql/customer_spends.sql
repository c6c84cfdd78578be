-- Each dated spend with the customer who now holds its account.
SELECT customer_id, transaction_date, merchant_category, -amount::DECIMAL(24, 6) AS spend
FROM $transactions JOIN $accounts USING (account_id)
WHERE amount < 0 AND transaction_date IS NOT NULL
