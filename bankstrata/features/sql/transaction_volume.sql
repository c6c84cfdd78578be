SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'NaT') AS month_year,
       sum(abs(amount)::DECIMAL(24, 6))::DOUBLE AS total_transaction_volume,
       total_transaction_volume / count(*) AS avg_transaction_value
FROM $transactions
GROUP BY month_year
