SELECT customer_id, days_since_last_transaction FROM $gold_risk_features
