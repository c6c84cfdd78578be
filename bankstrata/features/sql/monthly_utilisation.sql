SELECT month_year,
       coalesce(sum(avg_balance::DECIMAL(24, 6))::DOUBLE
                / nullif(sum(credit_limit::DECIMAL(24, 6))::DOUBLE, 0), 0) AS avg_credit_utilisation
FROM $summaries_to_accounts
GROUP BY month_year
