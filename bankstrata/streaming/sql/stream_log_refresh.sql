-- The extracts up to the log's start, with each logged key's last committed row in their place.
WITH logged AS (
    SELECT * FROM $committed_changes
    QUALIFY commit_position = max(commit_position) OVER (PARTITION BY table_name, record_key)
), final_customer_accounts AS (
    SELECT * FROM customer_accounts
    ANTI JOIN logged ON table_name = 'customer_accounts' AND record_key = account_id
    WHERE extracted_at <= '2025-03-01 06:00:00'
    UNION ALL SELECT record_key, account_image.*, committed_at FROM logged
    WHERE table_name = 'customer_accounts' AND operation <> 'delete'
), final_account_transactions AS (
    SELECT * FROM account_transactions
    ANTI JOIN logged ON table_name = 'account_transactions' AND record_key = transaction_id
    WHERE extracted_at <= '2025-03-01 06:00:00'
    UNION ALL SELECT record_key, transaction_image.*, committed_at FROM logged
    WHERE table_name = 'account_transactions' AND operation <> 'delete'
), final_risk_flags AS (
    SELECT * FROM risk_flags
    ANTI JOIN logged ON table_name = 'risk_flags' AND record_key = flag_id
    WHERE extracted_at <= '2025-03-01 06:00:00'
    UNION ALL SELECT record_key, flag_image.*, committed_at FROM logged
    WHERE table_name = 'risk_flags' AND operation <> 'delete'
), final_monthly_summaries AS (
    SELECT * FROM monthly_summaries
    ANTI JOIN logged ON table_name = 'monthly_summaries' AND record_key = summary_id
    WHERE extracted_at <= '2025-03-01 06:00:00'
    UNION ALL SELECT record_key, summary_image.*, committed_at FROM logged
    WHERE table_name = 'monthly_summaries' AND operation <> 'delete'
)
SELECT * FROM (
    WITH customer_accounts AS (SELECT * FROM final_customer_accounts),
         account_transactions AS (SELECT * FROM final_account_transactions),
         risk_flags AS (SELECT * FROM final_risk_flags),
         monthly_summaries AS (SELECT * FROM final_monthly_summaries)
    SELECT * FROM $gold_analytics_monthly
)
