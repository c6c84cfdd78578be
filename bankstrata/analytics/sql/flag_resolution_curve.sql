WITH lives AS (
    SELECT severity, resolved, if(resolved, resolved_date, DATE '2025-07-01') - flag_date AS days
    FROM $flags WHERE days >= 0
), steps AS (
    SELECT s.severity, s.days::INT AS duration_days, count(*) AS at_risk,
           count(*) FILTER (resolved AND l.days = s.days) AS resolved_count
    FROM (SELECT DISTINCT severity, days FROM lives WHERE resolved) s
    JOIN lives l ON l.severity = s.severity AND l.days >= s.days
    GROUP BY ALL
)
SELECT *, product(1 - resolved_count / at_risk)
              OVER (PARTITION BY severity ORDER BY duration_days) AS still_open_share
FROM steps
