SELECT transaction_id, coalesce(strftime(transaction_date, '%Y-%m'), 'NaT') AS month_year,
       transaction_type,
       row_number() OVER (stratum ORDER BY md5(transaction_id), transaction_id)::INT AS draw_no,
       count(*) OVER stratum AS stratum_size, amount
FROM $transactions
WINDOW stratum AS (PARTITION BY month_year, transaction_type)
QUALIFY draw_no <= 25
