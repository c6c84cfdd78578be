SELECT customer_id, transaction_count_90d FROM $gold_risk_features
