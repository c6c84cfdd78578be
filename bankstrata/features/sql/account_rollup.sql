SELECT customer_id, total_balance, num_accounts, credit_utilisation_ratio FROM $gold_risk_features
