SELECT count(*) AS total_active_accounts FROM $accounts WHERE status = 'active'
