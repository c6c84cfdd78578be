WITH monthly AS (
    SELECT date_trunc('month', transaction_date) AS month, merchant_category AS kind, count(*) AS n,
           sum(abs(amount)::DECIMAL(24, 6)) AS size
    FROM $transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT strftime(m.month, '%Y-%m') AS month_year, m.kind AS merchant_category,
       m.n AS transaction_count, m.size::DOUBLE AS volume,
       coalesce(volume / nullif(sum(m.size) OVER (PARTITION BY m.month), 0)::DOUBLE, 0)
           AS volume_share,
       row_number() OVER (PARTITION BY m.month ORDER BY m.n DESC, m.kind)::INT AS count_rank,
       volume / nullif(p.size, 0)::DOUBLE AS month_ratio,
       volume / nullif(y.size, 0)::DOUBLE AS year_ratio
FROM monthly m
LEFT JOIN monthly p ON p.kind = m.kind AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.kind = m.kind AND y.month = m.month - INTERVAL 12 MONTH
