SELECT * EXCLUDE (extracted_at) FROM $dedupe_latest ORDER BY transaction_id DESC LIMIT 100
