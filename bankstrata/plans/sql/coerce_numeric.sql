SELECT * EXCLUDE (account_id, month_year) FROM $summaries
