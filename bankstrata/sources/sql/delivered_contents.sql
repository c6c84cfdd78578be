-- The distinct rows of all four tables, with each row's values as one comparable text.
SELECT 'customer_accounts' AS table_name, account_id AS record_key, extracted_at,
       json_array(customer_id, customer_name, account_type, open_date, status, credit_limit + 0.0,
                  balance + 0.0, currency, branch_code)::VARCHAR AS content
FROM $account_rows
UNION ALL
SELECT 'account_transactions', transaction_id, extracted_at,
       json_array(account_id, transaction_date, amount + 0.0, transaction_type, merchant_category,
                  status, reference_code)::VARCHAR
FROM $transaction_rows
UNION ALL
SELECT 'risk_flags', flag_id, extracted_at,
       json_array(customer_id, flag_type, flag_date, severity, resolved, resolved_date,
                  notes)::VARCHAR
FROM $flag_rows
UNION ALL
SELECT 'monthly_summaries', summary_id, extracted_at,
       json_array(account_id, month_year, total_credits + 0.0, total_debits + 0.0,
                  avg_balance + 0.0, transaction_count, flagged_count)::VARCHAR
FROM $summary_rows
