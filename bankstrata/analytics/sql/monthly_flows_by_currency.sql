SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'NaT') AS month_year,
       coalesce(a.currency, 'unknown') AS currency, t.status,
       count(*) AS transaction_count, count(DISTINCT account_id) AS account_count,
       sum(greatest(amount, 0)::DECIMAL(24, 6))::DOUBLE AS inflow,
       sum(greatest(-amount, 0)::DECIMAL(24, 6))::DOUBLE AS outflow
FROM $transactions t LEFT JOIN $accounts a USING (account_id)
GROUP BY ALL
