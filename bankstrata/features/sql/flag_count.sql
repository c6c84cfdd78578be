SELECT customer_id, count(*) AS num_risk_flags FROM $flags GROUP BY customer_id
