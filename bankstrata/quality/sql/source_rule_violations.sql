WITH accepted (table_name, column_name, choices) AS (VALUES
    ('customer_accounts', 'status', ['active', 'closed', 'suspended']),
    ('customer_accounts', 'currency', ['GBP', 'USD', 'EUR']),
    ('account_transactions', 'status', ['posted', 'pending', 'reversed']),
    ('risk_flags', 'severity', ['low', 'medium', 'high', 'critical']),
    ('risk_flags', 'resolved', ['0', '1'])
), judged AS (
    SELECT table_name, record_key, column_name,
           CASE WHEN cell IS NULL THEN if(column_name = 'resolved_date', NULL, 'missing')
                WHEN suffix(column_name, '_date') AND NOT (
                    regexp_matches(cell, '^\d{4}-\d\d-\d\d') AND cell >= '0001'
                    AND try_cast(left(cell, 10) AS DATE) IS NOT NULL) THEN 'bad_date'
                WHEN column_name = 'month_year' AND NOT (
                    regexp_full_match(cell, '\d{4}-(0[1-9]|1[0-2])') AND cell >= '0001')
                    THEN 'bad_date'
                WHEN NOT list_contains(choices, cell) THEN 'not_accepted'
                WHEN column_name = 'resolved_date' AND record_key IN (
                    SELECT flag_id FROM $flags WHERE resolved_date < flag_date)
                    THEN 'out_of_order' END AS rule_name
    FROM $current_cells LEFT JOIN accepted USING (table_name, column_name)
)
SELECT * FROM judged WHERE rule_name IS NOT NULL
