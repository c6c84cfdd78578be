SELECT branch_code, count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(-amount::DECIMAL(24, 6)) FILTER (amount < 0), 0)::DOUBLE AS total_spend
FROM $transactions t JOIN $accounts USING (account_id)
WHERE t.status = 'posted' AND currency = 'GBP'
    AND transaction_date BETWEEN '2025-01-01' AND '2025-03-31'
GROUP BY branch_code
