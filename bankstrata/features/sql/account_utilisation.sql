SELECT account_id, coalesce(balance / nullif(credit_limit, 0), 0) AS utilisation FROM $accounts
