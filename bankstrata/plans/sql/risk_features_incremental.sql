WITH earlier AS (
    WITH cutoffs AS (SELECT DATE '2025-07-01' AS scoring_date, TIMESTAMP '2025-07-01' AS cutoff)
    SELECT * FROM $features_by_cutoff
), later AS $gold_risk_features
SELECT customer_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM earlier)
            THEN 'update' ELSE 'insert' END AS change_type,
       * EXCLUDE (customer_id, scoring_date)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL BY NAME
SELECT customer_id, 'delete' AS change_type FROM earlier ANTI JOIN later USING (customer_id)
