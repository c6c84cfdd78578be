SELECT * EXCLUDE (extracted_at, replaced_at) FROM $clean_transaction_rows WHERE replaced_at IS NULL
