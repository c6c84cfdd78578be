WITH fitted AS (
    SELECT account_id, count(*)::INT AS month_count, regr_slope(total_debits, n) AS slope,
           avg(total_debits) + slope * (2025 * 12 + 7 - avg(n)) AS forecast
    FROM $account_months
    WHERE account_id <> 'unknown' AND month_year < '2025-07'
    GROUP BY account_id
    HAVING count(*) >= 6
)
SELECT account_id, month_count, if(abs(slope) < 1e-7, 0, slope) AS monthly_trend,
       if(forecast < 1e-7, 0, forecast) AS forecast_debits
FROM fitted
