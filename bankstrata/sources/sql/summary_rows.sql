-- The distinct delivered summary rows: raw, but with NaN as null.
SELECT DISTINCT * REPLACE (
    if(isnan(total_credits), NULL, total_credits) AS total_credits,
    if(isnan(total_debits), NULL, total_debits) AS total_debits,
    if(isnan(avg_balance), NULL, avg_balance) AS avg_balance)
FROM monthly_summaries
