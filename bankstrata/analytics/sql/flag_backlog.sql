SELECT day::DATE AS report_date, severity,
       count(*) FILTER (flag_date = day) AS raised_count,
       count(*) FILTER (resolved AND resolved_date = day) AS resolved_count,
       count(*) FILTER (flag_date <= day AND NOT (resolved AND resolved_date <= day)) AS open_count
FROM $flags, generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY) AS days (day)
WHERE flag_date IS NOT NULL AND (NOT resolved OR resolved_date >= flag_date)
GROUP BY ALL
