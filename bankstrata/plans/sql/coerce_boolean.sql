SELECT flag_id, resolved FROM $flags
