WITH RECURSIVE edges (a, b) AS MATERIALIZED (
    SELECT unnest([payer, payee]), unnest([payee, payer]) FROM $transfer_links
), reach (account_id, root) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, root FROM reach JOIN edges ON a = account_id AND b > root
)
SELECT account_id, min(root) AS group_id, count(*) OVER (PARTITION BY min(root)) AS group_size
FROM reach
GROUP BY account_id
