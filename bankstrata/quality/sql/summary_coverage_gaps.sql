WITH expected AS (
    SELECT account_id, unnest(generate_series(min(n), max(n))) AS n
    FROM $account_months WHERE account_id <> 'unknown' GROUP BY account_id
)
SELECT account_id, printf('%04d-%02d', (n - 1) // 12, (n - 1) % 12 + 1) AS month_year,
       coalesce(issued, 0) AS summary_count, if(issued IS NULL, 'missing', 'doubled') AS problem
FROM expected LEFT JOIN $account_months USING (account_id, n)
WHERE issued IS DISTINCT FROM 1
