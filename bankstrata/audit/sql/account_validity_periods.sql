WITH starts AS (
    SELECT * FROM $account_rows
    QUALIFY (customer_id, status, credit_limit) IS DISTINCT FROM
        lag((customer_id, status, credit_limit))
            OVER (PARTITION BY account_id ORDER BY extracted_at)
)
SELECT account_id, row_number() OVER periods::INT AS period_no, extracted_at AS valid_from,
       lead(extracted_at) OVER periods AS valid_to, customer_id, status, credit_limit
FROM starts
WINDOW periods AS (PARTITION BY account_id ORDER BY extracted_at)
