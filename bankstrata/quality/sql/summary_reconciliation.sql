SELECT summary_id, s.account_id, month_year,
       round(total_credits::DECIMAL(24, 6) - sum(greatest(amount, 0)::DECIMAL(24, 6)), 2)::DOUBLE
           AS credit_gap,
       round(total_debits::DECIMAL(24, 6) - sum(greatest(-amount, 0)::DECIMAL(24, 6)), 2)::DOUBLE
           AS debit_gap,
       transaction_count - count(transaction_id) AS count_gap
FROM $summaries s LEFT JOIN $transactions t
    ON t.account_id = s.account_id AND strftime(transaction_date, '%Y-%m') = month_year
WHERE s.account_id <> 'unknown'
GROUP BY summary_id, s.account_id, month_year, total_credits, total_debits, transaction_count
HAVING credit_gap <> 0 OR debit_gap <> 0 OR count_gap <> 0
