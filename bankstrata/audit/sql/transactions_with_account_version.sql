SELECT transaction_id, t.account_id, transaction_date, amount,
       customer_id, a.status AS account_status, credit_limit
FROM $transactions t LEFT JOIN $clean_account_rows a
    ON a.account_id = t.account_id AND extracted_at::DATE <= transaction_date
    AND transaction_date < coalesce(replaced_at::DATE, 'infinity')
