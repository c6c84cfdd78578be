SELECT customer_id, avg_monthly_debits FROM $gold_risk_features
