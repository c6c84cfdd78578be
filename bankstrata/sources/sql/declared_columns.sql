-- Each source table's columns, the key first.
SELECT * FROM (VALUES
    ('customer_accounts', ['account_id', 'customer_id', 'customer_name', 'account_type',
        'open_date', 'status', 'credit_limit', 'balance', 'currency', 'branch_code']),
    ('account_transactions', ['transaction_id', 'account_id', 'transaction_date', 'amount',
        'transaction_type', 'merchant_category', 'status', 'reference_code']),
    ('risk_flags', ['flag_id', 'customer_id', 'flag_type', 'flag_date', 'severity', 'resolved',
        'resolved_date', 'notes']),
    ('monthly_summaries', ['summary_id', 'account_id', 'month_year', 'total_credits',
        'total_debits', 'avg_balance', 'transaction_count', 'flagged_count'])
) AS declared (source_name, names)
