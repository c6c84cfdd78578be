-- The column profile with exact numbers of distinct values.
WITH declared AS (
    SELECT *, column_name IN ('credit_limit', 'balance', 'amount', 'resolved', 'total_credits',
        'total_debits', 'avg_balance', 'transaction_count', 'flagged_count') AS is_number
    FROM (SELECT source_name AS table_name, unnest(names) AS column_name FROM $declared_columns)
)
SELECT table_name, column_name, count(record_key) AS row_count,
       count(record_key) - count(cell) AS missing_count,
       count(DISTINCT cell) AS distinct_estimate,
       if(is_number, NULL, count(*) FILTER (cell = '')) AS empty_count,
       if(is_number, NULL, max(length(cell))) AS max_length,
       if(is_number, min(try_cast(cell AS DOUBLE)), NULL) AS min_number,
       if(is_number, max(try_cast(cell AS DOUBLE)), NULL) AS max_number
FROM declared LEFT JOIN $current_cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_number
