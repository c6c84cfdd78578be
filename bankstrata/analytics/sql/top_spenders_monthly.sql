WITH monthly AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month_year, customer_id,
           round(sum(spend), 2) AS spend
    FROM $customer_spends
    WHERE customer_id <> 'unknown'
    GROUP BY ALL
)
SELECT month_year,
       row_number() OVER (PARTITION BY month_year ORDER BY spend DESC, customer_id)::INT
           AS spend_rank,
       customer_id, spend::DOUBLE AS total_spend,
       coalesce(spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY month_year), 0)::DOUBLE, 0)
           AS spend_share
FROM monthly
QUALIFY spend_rank <= 10
