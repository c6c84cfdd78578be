SELECT coalesce(strftime(flag_date, '%Y-%m'), 'NaT') AS month_year,
       count(DISTINCT customer_id) AS flagged_customers_count
FROM $flags
GROUP BY ALL
