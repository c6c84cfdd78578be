-- The risk features for each row of `cutoffs (scoring_date, cutoff)`, which the enclosing
-- statement defines, from the rows that were the latest just before the cutoff.
WITH held AS (
    SELECT * FROM $clean_account_rows
    JOIN cutoffs ON extracted_at < cutoff AND cutoff <= coalesce(replaced_at, 'infinity')
), holdings AS (
    SELECT scoring_date, cutoff, customer_id, count(*) AS num_accounts,
           sum(balance::DECIMAL(24, 6))::DOUBLE AS total_balance,
           sum(credit_limit::DECIMAL(24, 6))::DOUBLE AS total_limit
    FROM held GROUP BY ALL
), activity AS (
    SELECT cutoff, customer_id, max(transaction_date) AS last_date,
           count(*) FILTER (transaction_date >= scoring_date - 90) AS recent,
           sum(-amount::DECIMAL(24, 6))
               FILTER (transaction_date >= scoring_date - 90 AND amount < 0) AS spend
    FROM $clean_transaction_rows t JOIN held USING (account_id)
    WHERE t.extracted_at < cutoff AND cutoff <= coalesce(t.replaced_at, 'infinity')
    GROUP BY ALL
), debits AS (
    SELECT cutoff, customer_id, sum(total_debits::DECIMAL(24, 6))::DOUBLE / count(*) AS mean
    FROM $clean_summary_rows s JOIN held USING (account_id)
    WHERE s.extracted_at < cutoff AND cutoff <= coalesce(s.replaced_at, 'infinity')
    GROUP BY ALL
), flagged AS (
    SELECT cutoff, customer_id, count(*) AS flags, bool_or(NOT resolved) AS any_open,
           max(score) AS worst
    FROM $clean_flag_rows
    JOIN cutoffs ON extracted_at < cutoff AND cutoff <= coalesce(replaced_at, 'infinity')
    GROUP BY ALL
)
SELECT customer_id, total_balance, num_accounts,
       coalesce(total_balance / nullif(total_limit, 0), 0) AS credit_utilisation_ratio,
       coalesce(scoring_date - last_date, 99999) AS days_since_last_transaction,
       coalesce(recent, 0) AS transaction_count_90d,
       coalesce(spend, 0)::DOUBLE AS total_spend_90d,
       coalesce(flags, 0) AS num_risk_flags,
       coalesce(any_open, false) AS has_unresolved_flag,
       coalesce(worst, 0)::BIGINT AS max_flag_severity,
       coalesce(mean, 0) AS avg_monthly_debits,
       scoring_date::VARCHAR AS scoring_date
FROM holdings
LEFT JOIN activity USING (cutoff, customer_id)
LEFT JOIN debits USING (cutoff, customer_id)
LEFT JOIN flagged USING (cutoff, customer_id)
