SELECT s.account_id, s.* EXCLUDE (account_id), customer_id,
       coalesce(credit_limit, 0) AS credit_limit
FROM $summaries s LEFT JOIN $accounts USING (account_id)
