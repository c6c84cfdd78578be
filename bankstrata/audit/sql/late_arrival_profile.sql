WITH arrivals AS (
    SELECT transaction_date, (extracted_at::DATE - transaction_date)::INT AS days
    FROM $clean_transaction_rows
    QUALIFY extracted_at = min(extracted_at) OVER (PARTITION BY transaction_id)
)
SELECT strftime(transaction_date, '%Y-%m') AS month_year, count(*) AS transaction_count,
       count(*) FILTER (days < 0) AS early_count, count(*) FILTER (days > 1) AS late_count,
       list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_lag_days,
       list(days ORDER BY days)[(count(*) * 99 + 99) // 100] AS p99_lag_days,
       max(days) AS max_lag_days
FROM arrivals
WHERE transaction_date IS NOT NULL
GROUP BY month_year
