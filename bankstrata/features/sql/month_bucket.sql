SELECT transaction_id, coalesce(strftime(transaction_date, '%Y-%m'), 'NaT') AS month_year
FROM $transactions
