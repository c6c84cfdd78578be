WITH deliveries (table_name, extract_day) AS (
    SELECT 'customer_accounts', extracted_at::DATE FROM customer_accounts
    UNION ALL SELECT 'account_transactions', extracted_at::DATE FROM account_transactions
    UNION ALL SELECT 'risk_flags', extracted_at::DATE FROM risk_flags
    UNION ALL SELECT 'monthly_summaries', extracted_at::DATE FROM monthly_summaries
), calendar AS (
    SELECT table_name,
           unnest(generate_series(min(extract_day), (SELECT max(extract_day) FROM deliveries),
                                  INTERVAL 1 DAY))::DATE AS extract_day
    FROM deliveries GROUP BY table_name
), daily AS (
    SELECT c.*, count(d.table_name) AS row_count
    FROM calendar c LEFT JOIN deliveries d USING (table_name, extract_day)
    GROUP BY ALL
)
SELECT *, median(row_count) OVER before AS usual_rows
FROM daily
WINDOW before AS (PARTITION BY table_name ORDER BY extract_day
                  ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER before >= 7
    AND row_count < usual_rows / 4 AND sqrt(usual_rows) - sqrt(row_count) > 3
