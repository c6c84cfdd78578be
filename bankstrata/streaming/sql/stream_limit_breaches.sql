SELECT account_id, extracted_at AS breached_at, customer_id, balance, credit_limit
FROM (SELECT *, credit_limit > 0 AND balance > credit_limit AS is_over FROM $clean_account_rows)
QUALIFY is_over AND NOT lag(is_over, 1, false) OVER (PARTITION BY account_id ORDER BY extracted_at)
