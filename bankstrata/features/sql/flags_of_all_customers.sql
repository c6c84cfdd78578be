SELECT customer_id, num_risk_flags, has_unresolved_flag, max_flag_severity FROM $gold_risk_features
