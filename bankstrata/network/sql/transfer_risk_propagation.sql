WITH RECURSIVE links AS MATERIALIZED $transfer_links,
nodes AS MATERIALIZED (
    SELECT account_id, coalesce(risk, 0) AS own_risk
    FROM (SELECT DISTINCT unnest([payer, payee]) AS account_id FROM links)
    LEFT JOIN $account_risks USING (account_id)
), scores (step, account_id, own_risk, network_risk) AS (
    SELECT 0, account_id, own_risk, own_risk::DOUBLE FROM nodes
    UNION ALL
    SELECT s.step + 1, s.account_id, s.own_risk,
           s.own_risk / 2 + coalesce(sum(weight * p.network_risk) / sum(weight), 0) / 2
    FROM scores s LEFT JOIN links ON payee = s.account_id LEFT JOIN scores p ON p.account_id = payer
    WHERE s.step < 10
    GROUP BY s.step, s.account_id, s.own_risk
)
SELECT account_id, own_risk, network_risk FROM scores WHERE step = 10
