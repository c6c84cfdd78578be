-- Every distinct flag row, cleaned and scored, with the time at which the next one replaced it.
SELECT flag_id,
       coalesce(customer_id, 'unknown') AS customer_id,
       coalesce(flag_type, 'unknown') AS flag_type,
       CASE WHEN regexp_matches(flag_date, '^\d{4}-\d\d-\d\d') AND flag_date >= '0001'
            THEN try_cast(left(flag_date, 10) AS DATE) END AS flag_date,
       coalesce(severity, 'unknown') AS severity,
       coalesce(resolved, 0) <> 0 AS resolved,
       CASE WHEN regexp_matches(resolved_date, '^\d{4}-\d\d-\d\d') AND resolved_date >= '0001'
            THEN try_cast(left(resolved_date, 10) AS DATE) END AS resolved_date,
       coalesce(notes, 'unknown') AS notes,
       CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3
                     WHEN 'critical' THEN 4 ELSE 0 END AS score,
       extracted_at,
       lead(extracted_at) OVER (PARTITION BY flag_id ORDER BY extracted_at) AS replaced_at
FROM $flag_rows
