SELECT * EXCLUDE (extracted_at, replaced_at) FROM $clean_flag_rows WHERE replaced_at IS NULL
