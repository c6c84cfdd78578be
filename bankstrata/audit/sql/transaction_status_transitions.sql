WITH runs AS (
    SELECT * FROM $clean_transaction_rows
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY transaction_id ORDER BY extracted_at)
), moves AS (
    SELECT strftime(extracted_at, '%Y-%m') AS month_year,
           lag(status) OVER own AS from_status, status AS to_status,
           extracted_at::DATE - lag(extracted_at::DATE) OVER own AS days
    FROM runs
    WINDOW own AS (PARTITION BY transaction_id ORDER BY extracted_at)
)
SELECT month_year, from_status, to_status, count(*) AS transition_count,
       sum(days) / count(*) AS mean_wait_days, max(days)::INT AS max_wait_days
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
