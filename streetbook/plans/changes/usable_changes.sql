SELECT DISTINCT * FROM street_changes
WHERE log_nu IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('INS', 'UPD', 'DEL')
