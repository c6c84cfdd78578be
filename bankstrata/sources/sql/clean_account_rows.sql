-- Every distinct account row, cleaned, with the time at which the next one replaced it.
SELECT account_id,
       coalesce(customer_id, 'unknown') AS customer_id,
       coalesce(customer_name, 'unknown') AS customer_name,
       coalesce(account_type, 'unknown') AS account_type,
       CASE WHEN regexp_matches(open_date, '^\d{4}-\d\d-\d\d') AND open_date >= '0001'
            THEN try_cast(left(open_date, 10) AS DATE) END AS open_date,
       coalesce(status, 'unknown') AS status,
       coalesce(credit_limit, 0) AS credit_limit,
       coalesce(balance, 0) AS balance,
       coalesce(currency, 'unknown') AS currency,
       coalesce(branch_code, 'unknown') AS branch_code,
       extracted_at,
       lead(extracted_at) OVER (PARTITION BY account_id ORDER BY extracted_at) AS replaced_at
FROM $account_rows
