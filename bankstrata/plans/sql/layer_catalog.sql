WITH early_accounts AS (SELECT * FROM customer_accounts WHERE extracted_at < '2025-06-01'),
early_transactions AS (SELECT * FROM account_transactions WHERE extracted_at < '2025-06-01'),
early_flags AS (SELECT * FROM risk_flags WHERE extracted_at < '2025-06-01'),
early_summaries AS (SELECT * FROM monthly_summaries WHERE extracted_at < '2025-06-01'),
earlier AS (
    WITH customer_accounts AS (SELECT * FROM early_accounts),
         account_transactions AS (SELECT * FROM early_transactions),
         risk_flags AS (SELECT * FROM early_flags),
         monthly_summaries AS (SELECT * FROM early_summaries)
    SELECT * FROM $layer_figures
)
SELECT 1 AS refresh_no, * FROM earlier
UNION ALL SELECT 2, * FROM $layer_figures
