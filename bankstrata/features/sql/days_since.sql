SELECT transaction_id, coalesce(DATE '2025-07-01' - transaction_date, 99999) AS age_days
FROM $transactions
