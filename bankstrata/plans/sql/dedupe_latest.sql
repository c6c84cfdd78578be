SELECT * FROM account_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) = 1
