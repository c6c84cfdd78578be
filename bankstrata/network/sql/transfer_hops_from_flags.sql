WITH RECURSIVE links AS MATERIALIZED $transfer_links,
reach (account_id, hops, nearest_origin) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id FROM $account_risks WHERE risk >= 3
    UNION ALL
    SELECT payee, min(hops) + 1, min(nearest_origin)
    FROM reach JOIN links ON payer = account_id
    WHERE payee NOT IN (SELECT account_id FROM recurring.reach)
    GROUP BY payee
)
SELECT * FROM reach
