SELECT flag_id, flag_date, resolved_date FROM $flags
