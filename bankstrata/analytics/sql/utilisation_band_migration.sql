WITH banded AS (
    SELECT account_id, month_year, n,
           least(greatest(floor(avg_balance / credit_limit * 4), 0), 4)::INT AS band
    FROM $account_months JOIN $accounts USING (account_id)
    WHERE credit_limit > 0
)
SELECT b.month_year, a.band AS from_band, b.band AS to_band, count(*) AS account_count,
       count(*) / sum(count(*)) OVER (PARTITION BY b.month_year, a.band) AS move_share
FROM banded a JOIN banded b ON a.account_id = b.account_id AND a.n + 1 = b.n
GROUP BY b.month_year, a.band, b.band
