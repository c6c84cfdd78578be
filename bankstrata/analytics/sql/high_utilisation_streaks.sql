WITH high AS (
    SELECT account_id, customer_id, month_year, avg_balance / credit_limit AS utilisation,
           n - row_number() OVER (PARTITION BY account_id ORDER BY n) AS streak
    FROM $account_months JOIN $accounts USING (account_id)
    WHERE credit_limit > 0 AND avg_balance / credit_limit >= 0.75
)
SELECT account_id, min(month_year) AS first_month, max(month_year) AS last_month, customer_id,
       count(*)::INT AS month_count, max(utilisation) AS peak_utilisation
FROM high
GROUP BY account_id, customer_id, streak
HAVING count(*) >= 3
