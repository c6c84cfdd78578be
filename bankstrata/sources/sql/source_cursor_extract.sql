SELECT DISTINCT *, CASE WHEN extracted_at <= '2025-05-15 12:00:00' THEN 1 ELSE 2 END AS pull_no
FROM account_transactions
WHERE extracted_at > '2025-03-31 06:00:00' AND extracted_at <= '2025-07-01 12:00:00'
