SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'NaT') AS month_year,
       merchant_category AS top_merchant_category
FROM $transactions
GROUP BY month_year, merchant_category
QUALIFY row_number() OVER (PARTITION BY month_year ORDER BY count(*) DESC, merchant_category) = 1
