SELECT * FROM $account_versions WHERE _is_current
