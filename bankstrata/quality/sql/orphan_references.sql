SELECT 'account_transactions' AS table_name, account_id AS missing_id, count(*) AS orphan_count,
       min(transaction_id) AS first_key, sum(abs(amount)::DECIMAL(24, 6))::DOUBLE AS affected_value
FROM $transactions ANTI JOIN $accounts USING (account_id) GROUP BY account_id
UNION ALL
SELECT 'monthly_summaries', account_id, count(*), min(summary_id),
       sum(total_debits::DECIMAL(24, 6))::DOUBLE
FROM $summaries ANTI JOIN $accounts USING (account_id) GROUP BY account_id
UNION ALL
SELECT 'risk_flags', customer_id, count(*), min(flag_id), NULL
FROM $flags ANTI JOIN $accounts USING (customer_id) GROUP BY customer_id
