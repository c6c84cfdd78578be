WITH cohorts AS (
    SELECT account_id, open_date, strftime(open_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM $accounts
)
SELECT cohort_month, date_diff('month', open_date, transaction_date)::INT AS age_months,
       cohort_size, count(DISTINCT account_id) AS active_accounts,
       active_accounts / cohort_size AS active_share,
       sum(abs(amount)::DECIMAL(24, 6))::DOUBLE AS volume
FROM cohorts JOIN $transactions USING (account_id)
WHERE age_months >= 0
GROUP BY cohort_month, age_months, cohort_size
