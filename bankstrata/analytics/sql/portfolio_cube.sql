SELECT grouping(a.branch_code, a.account_type, a.currency)::INT AS rolled_up,
       coalesce(a.branch_code, 'ALL') AS branch_code,
       coalesce(a.account_type, 'ALL') AS account_type,
       coalesce(a.currency, 'ALL') AS currency,
       count(*) AS account_count,
       count(*) FILTER (status = 'active') AS active_accounts,
       count(DISTINCT customer_id) AS customer_count,
       sum(balance::DECIMAL(24, 6))::DOUBLE AS total_balance,
       sum(credit_limit::DECIMAL(24, 6))::DOUBLE AS total_credit_limit,
       coalesce(total_balance / nullif(total_credit_limit, 0), 0) AS utilisation
FROM $accounts a
GROUP BY CUBE (a.branch_code, a.account_type, a.currency)
HAVING count(*) > 0
