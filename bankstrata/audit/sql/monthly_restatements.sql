WITH dated AS (
    SELECT * FROM $clean_transaction_rows
    JOIN $report_months ON month_year = strftime(transaction_date, '%Y-%m')
), reported AS (
    SELECT month_year, transaction_id, amount AS old FROM dated
    WHERE extracted_at::DATE <= next_month AND next_month < coalesce(replaced_at::DATE, 'infinity')
), standing AS (
    SELECT month_year, transaction_id, amount AS new FROM dated WHERE replaced_at IS NULL
)
SELECT month_year, count(old) AS first_count, count(new) AS current_count,
       coalesce(sum(abs(old)::DECIMAL(24, 6)), 0)::DOUBLE AS first_volume,
       coalesce(sum(abs(new)::DECIMAL(24, 6)), 0)::DOUBLE AS current_volume,
       count(new) FILTER (old IS NULL) AS added_count,
       count(old) FILTER (new IS NULL) AS removed_count,
       count(*) FILTER (old <> new) AS amended_count
FROM $report_months
LEFT JOIN (SELECT * FROM reported FULL JOIN standing USING (month_year, transaction_id))
    USING (month_year)
GROUP BY month_year
