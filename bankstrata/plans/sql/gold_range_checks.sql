WITH customers AS (
    SELECT count(*) AS row_count,
           count(*) FILTER (copies > 1) AS key_unique,
           count(*) FILTER (customer_id = 'unknown') AS customer_known,
           count(*) FILTER (round(credit_utilisation_ratio, 9) NOT BETWEEN 0 AND 1)
               AS utilisation_range,
           count(*) FILTER (days_since_last_transaction < 0) AS recency_range
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM $gold_risk_features)
), months AS (
    SELECT count(*) AS row_count,
           count(*) FILTER (copies > 1) AS key_unique,
           count(*) FILTER (NOT (regexp_full_match(month_year, '\d{4}-(0[1-9]|1[0-2])')
                                 AND month_year BETWEEN '0001' AND '2025-07')) AS month_real,
           count(*) FILTER (round(avg_credit_utilisation, 9) NOT BETWEEN 0 AND 1)
               AS utilisation_range
    FROM (SELECT *, count(*) OVER (PARTITION BY month_year) AS copies FROM $gold_analytics_monthly)
)
SELECT table_name, check_name, row_count, failing_rows,
       row_count > 0 AND failing_rows = 0 AS passed
FROM (
    SELECT 'risk_features' AS table_name, * FROM customers
    UNION ALL BY NAME
    SELECT 'analytics_monthly' AS table_name, * FROM months
) UNPIVOT (failing_rows FOR check_name IN (
    key_unique, customer_known, utilisation_range, recency_range, month_real))
