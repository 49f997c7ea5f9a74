SELECT record_id, reason = 'valid' AS is_valid, reason FROM ${checked}
