SELECT * EXCLUDE (extracted_at, replaced_at)
FROM $clean_account_rows
WHERE extracted_at <= '2024-12-31 06:00:00'
    AND (replaced_at IS NULL OR replaced_at > '2024-12-31 06:00:00')
