SELECT * EXCLUDE (extracted_at) FROM $account_rows
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extracted_at DESC) = 1
EXCEPT
SELECT * EXCLUDE (extracted_at) FROM $account_rows
WHERE extracted_at <= '2025-01-01'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extracted_at DESC) = 1
