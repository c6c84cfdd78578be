SELECT account_id, extracted_at AS last_seen_at, min(taken_at) AS first_missed_at,
       customer_id, status, balance
FROM $clean_account_rows
JOIN generate_series(TIMESTAMP '2024-01-01 06:00:00', TIMESTAMP '2025-07-01 06:00:00',
                     INTERVAL 6 MONTH) AS full_extracts (taken_at) ON taken_at > extracted_at
WHERE replaced_at IS NULL
GROUP BY ALL
