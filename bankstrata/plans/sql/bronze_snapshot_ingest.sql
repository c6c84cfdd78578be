WITH earlier AS (
    SELECT * EXCLUDE (extracted_at) FROM $transaction_rows
    WHERE extracted_at <= '2025-06-01 06:00:00'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) = 1
), later AS (
    SELECT * EXCLUDE (extracted_at) FROM $transaction_rows
    WHERE extracted_at <= '2025-07-01 06:00:00'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) = 1
)
SELECT *,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM earlier)
            THEN 'changed' ELSE 'new' END AS change_type
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
