WITH cutoffs AS (SELECT DATE '2025-07-01' AS scoring_date, TIMESTAMP 'infinity' AS cutoff)
SELECT * FROM $features_by_cutoff
