SELECT * EXCLUDE (open_date, credit_limit, balance) FROM $accounts
