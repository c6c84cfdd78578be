WITH cells AS (
    SELECT account_id, extracted_at, column_name, new_text
    FROM $account_rows UNPIVOT INCLUDE NULLS (new_text FOR column_name IN (
        customer_id, customer_name, account_type, open_date, status, currency, branch_code))
    UNION ALL BY NAME
    SELECT account_id, extracted_at, column_name, new_number
    FROM $account_rows UNPIVOT INCLUDE NULLS (new_number FOR column_name IN (credit_limit, balance))
)
SELECT account_id, extracted_at AS changed_at, column_name,
       lag(new_text) OVER cell AS old_text, new_text,
       lag(new_number) OVER cell AS old_number, new_number
FROM cells
WINDOW cell AS (PARTITION BY account_id, column_name ORDER BY extracted_at)
QUALIFY row_number() OVER cell > 1
    AND (old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number)
