SELECT * FROM $gold_risk_features
