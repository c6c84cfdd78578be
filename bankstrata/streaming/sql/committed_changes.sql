-- Each committed unit's last change of each key. A commit is timed no earlier than any before it.
WITH commits AS (
    SELECT DISTINCT unit_id, log_position AS commit_position,
           max(logged_at) OVER (ORDER BY log_position) AS committed_at
    FROM source_change_log WHERE operation = 'commit'
)
SELECT * FROM source_change_log JOIN commits USING (unit_id)
WHERE record_key IS NOT NULL AND operation IN ('insert', 'update', 'delete') AND table_name IN (
    'customer_accounts', 'account_transactions', 'risk_flags', 'monthly_summaries')
QUALIFY row_number() OVER (
    PARTITION BY unit_id, table_name, record_key ORDER BY log_position DESC) = 1
