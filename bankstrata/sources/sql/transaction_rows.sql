-- The distinct delivered transaction rows: raw, but with NaN as null.
SELECT DISTINCT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM account_transactions
