SELECT transaction_id, min(transaction_id) OVER booking AS original_id,
       account_id, transaction_date, amount, count(*) OVER booking AS group_size
FROM $transactions
WHERE transaction_date IS NOT NULL
    AND account_id NOT IN ('unknown', '') AND reference_code NOT IN ('unknown', '')
WINDOW booking AS (PARTITION BY account_id, transaction_date, amount, reference_code)
QUALIFY transaction_id <> original_id
