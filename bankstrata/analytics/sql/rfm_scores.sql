SELECT customer_id,
       (1 + 5 * (rank() OVER (ORDER BY days_since_last_transaction DESC) - 1)
            // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY transaction_count_90d) - 1)
            // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY round(total_spend_90d::DECIMAL(24, 6), 2)) - 1)
            // count(*) OVER ())::INT AS monetary_score
FROM $gold_risk_features
