SELECT * FROM $summaries
