SELECT t.account_id, t.* EXCLUDE (account_id), customer_id
FROM $transactions t LEFT JOIN $accounts USING (account_id)
