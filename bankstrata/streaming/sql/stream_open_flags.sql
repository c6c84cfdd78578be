SELECT customer_id, count(*) AS open_flags, max(score) AS max_open_severity,
       min(flag_date) AS oldest_open_date
FROM $flags
WHERE NOT resolved
GROUP BY customer_id
