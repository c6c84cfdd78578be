SELECT customer_id, total_spend_90d FROM $gold_risk_features
