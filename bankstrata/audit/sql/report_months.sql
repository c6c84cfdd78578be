SELECT strftime(first_day, '%Y-%m') AS month_year, first_day + INTERVAL 1 MONTH AS next_month
FROM generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months (first_day)
