-- Both publications of the account history, without their hashes.
WITH early AS (SELECT * FROM customer_accounts WHERE extracted_at < '2025-06-01'),
earlier AS (WITH customer_accounts AS (SELECT * FROM early) SELECT * FROM $account_versions)
SELECT 1 AS publication_no, * FROM earlier
UNION ALL SELECT 2, * FROM $account_versions
