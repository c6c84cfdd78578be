SELECT customer_id, bool_or(NOT resolved) AS has_unresolved_flag FROM $flags GROUP BY customer_id
