SELECT customer_id, max(score)::BIGINT AS max_flag_severity FROM $flags GROUP BY customer_id
