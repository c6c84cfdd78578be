SELECT flag_id, severity, score FROM $flags
