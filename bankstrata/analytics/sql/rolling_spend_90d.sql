WITH daily AS (
    SELECT customer_id, transaction_date AS day, count(*) AS n,
           sum(greatest(-amount, 0)::DECIMAL(24, 6)) AS spend
    FROM $transactions JOIN $accounts USING (account_id)
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.customer_id, d.day AS activity_date, sum(e.n)::BIGINT AS transaction_count_90d,
       round(sum(e.spend), 2)::DOUBLE AS total_spend_90d,
       (d.day - lag(d.day) OVER (PARTITION BY d.customer_id ORDER BY d.day))::INT
           AS days_since_previous
FROM daily d JOIN daily e ON d.customer_id = e.customer_id AND d.day - e.day BETWEEN 0 AND 90
GROUP BY d.customer_id, d.day
