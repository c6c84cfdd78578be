SELECT account_id, extracted_at AS last_activity_at,
       lead(extracted_at) OVER (PARTITION BY account_id ORDER BY extracted_at) AS resumed_at
FROM (SELECT DISTINCT account_id, extracted_at FROM account_transactions)
WHERE account_id IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(extracted_at) FROM account_transactions))
    > last_activity_at + INTERVAL 90 DAY
