SELECT transaction_id, account_id, transaction_date, amount,
       row_number() OVER lines AS line_no,
       round(sum(amount::DECIMAL(24, 6)) OVER lines, 2)::DOUBLE AS running_total
FROM $transactions
WHERE status = 'posted' AND transaction_date IS NOT NULL AND account_id <> 'unknown'
WINDOW lines AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
