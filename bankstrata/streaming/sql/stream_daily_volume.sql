SELECT transaction_date, merchant_category, count(*) AS transaction_count,
       round(sum(abs(amount)::DECIMAL(24, 6)), 2)::DOUBLE AS volume,
       round(sum(greatest(-amount, 0)::DECIMAL(24, 6)), 2)::DOUBLE AS spend
FROM $transactions
WHERE transaction_date IS NOT NULL
GROUP BY ALL
