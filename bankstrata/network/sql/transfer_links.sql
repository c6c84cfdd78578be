SELECT any_value(account_id) FILTER (amount < 0) AS payer,
       any_value(account_id) FILTER (amount > 0) AS payee, max(amount) AS weight
FROM $transactions
WHERE transaction_type = 'transfer'
    AND account_id NOT IN ('unknown', '') AND reference_code NOT IN ('unknown', '')
GROUP BY reference_code
HAVING count(*) FILTER (amount < 0) = 1 AND count(*) FILTER (amount > 0) = 1 AND payer <> payee
