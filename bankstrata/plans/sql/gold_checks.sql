SELECT *, row_count > 0 AND failing_rows = 0 AS passed
FROM (
    SELECT 'required_fields_not_null' AS check_name, 'risk_features' AS table_name,
           count(*) AS row_count,
           count(*) FILTER (customer_id IS NULL OR scoring_date IS NULL) AS failing_rows
    FROM $gold_risk_features
    UNION ALL
    SELECT 'monthly_rows_valid', 'analytics_monthly', count(*),
           count(*) FILTER (regexp_full_match(month_year, '\d{4}-\d\d') IS NOT true)
    FROM $gold_analytics_monthly
)
