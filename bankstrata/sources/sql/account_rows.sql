-- The distinct delivered account rows: raw, but with NaN as null.
SELECT DISTINCT * REPLACE (
    if(isnan(credit_limit), NULL, credit_limit) AS credit_limit,
    if(isnan(balance), NULL, balance) AS balance)
FROM customer_accounts
