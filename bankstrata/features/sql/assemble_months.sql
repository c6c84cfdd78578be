SELECT * FROM $gold_analytics_monthly
