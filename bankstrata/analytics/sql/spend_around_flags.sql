WITH pairs AS (
    SELECT flag_id, customer_id, flag_date, spend, transaction_date - flag_date AS days
    FROM $flags LEFT JOIN $customer_spends USING (customer_id)
    WHERE flag_date IS NOT NULL AND customer_id <> 'unknown'
)
SELECT flag_id, customer_id, flag_date,
       count(*) FILTER (days BETWEEN -30 AND -1) AS count_before,
       round(coalesce(sum(spend) FILTER (days BETWEEN -30 AND -1), 0), 2)::DOUBLE AS spend_before,
       count(*) FILTER (days BETWEEN 0 AND 29) AS count_after,
       round(coalesce(sum(spend) FILTER (days BETWEEN 0 AND 29), 0), 2)::DOUBLE AS spend_after
FROM pairs
GROUP BY ALL
