SELECT month_year, count(account_id) AS known_accounts,
       count(*) FILTER (status = 'active') AS active_accounts,
       count(DISTINCT customer_id) FILTER (status = 'active') AS active_customers,
       sum(if(status = 'active', balance, 0)::DECIMAL(24, 6))::DOUBLE AS total_balance,
       sum(if(status = 'active', credit_limit, 0)::DECIMAL(24, 6))::DOUBLE AS total_credit_limit
FROM $report_months LEFT JOIN $clean_account_rows
    ON extracted_at < next_month AND next_month <= coalesce(replaced_at, 'infinity')
GROUP BY month_year
