WITH observed AS (
    SELECT * FROM (
        SELECT scoring_date = '2025-01-01' AS is_baseline,
               round(total_balance::DECIMAL(24, 6), 2)::DOUBLE AS total_balance,
               round(total_spend_90d::DECIMAL(24, 6), 2)::DOUBLE AS total_spend_90d,
               days_since_last_transaction, transaction_count_90d, num_risk_flags
        FROM $risk_features_backfill WHERE scoring_date IN ('2025-01-01', '2025-07-01')
    ) UNPIVOT (x FOR feature_name IN (total_balance, total_spend_90d, days_since_last_transaction,
                                      transaction_count_90d, num_risk_flags))
), populations AS (
    SELECT feature_name, list(x ORDER BY x) FILTER (is_baseline) AS sorted,
           count(*) FILTER (is_baseline) AS n, count(*) FILTER (NOT is_baseline) AS m,
           (sum(x::DECIMAL(24, 6)) FILTER (is_baseline))::DOUBLE / n AS baseline_mean,
           (sum(x::DECIMAL(24, 6)) FILTER (NOT is_baseline))::DOUBLE / m AS current_mean
    FROM observed GROUP BY feature_name HAVING n > 0
), cut AS (
    SELECT * EXCLUDE (sorted),
           list_distinct([sorted[(k * n + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM populations
), shares AS (
    SELECT feature_name, len([edge FOR edge IN edges IF edge < x]) AS bin,
           greatest(count(*) FILTER (is_baseline) / n, 0.0001) AS b,
           greatest(count(*) FILTER (NOT is_baseline) / m, 0.0001) AS c
    FROM observed JOIN cut USING (feature_name)
    GROUP BY feature_name, bin, n, m
)
SELECT feature_name, (len(edges) + 1)::INT AS bin_count, baseline_mean, current_mean,
       sum((c - b) * ln(c / b)) AS stability_index
FROM cut JOIN shares USING (feature_name)
GROUP BY ALL
