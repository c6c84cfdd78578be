SELECT transaction_id, account_id, transaction_date, -amount AS spend,
       count(*) OVER earlier AS baseline_count,
       (sum(-amount::DECIMAL(24, 6)) OVER earlier)::DOUBLE / count(*) OVER earlier AS baseline_mean
FROM $transactions
WHERE amount < 0 AND transaction_date IS NOT NULL AND account_id <> 'unknown'
WINDOW earlier AS (PARTITION BY account_id ORDER BY transaction_date
                   RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_count >= 5 AND round(spend / baseline_mean, 9) > 10
