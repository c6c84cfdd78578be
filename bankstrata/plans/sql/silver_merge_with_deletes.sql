SELECT * EXCLUDE (replaced_at)
FROM $clean_transaction_rows
WHERE replaced_at IS NULL AND NOT EXISTS (
    SELECT 1 FROM source_deletions
    WHERE source_name = 'account_transactions' AND record_key = transaction_id
        AND deleted_at >= extracted_at)
