WITH cutoffs AS (
    SELECT day::DATE AS scoring_date, day + INTERVAL 1 DAY AS cutoff
    FROM generate_series(DATE '2024-04-01', DATE '2025-07-01', INTERVAL 3 MONTH) AS quarters (day)
)
SELECT * FROM $features_by_cutoff
