SELECT * FROM usable_changes
QUALIFY row_number() OVER (PARTITION BY log_nu ORDER BY changed_at DESC, change_id DESC) = 1
