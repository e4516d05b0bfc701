SELECT s.*, NULL::BIGINT AS last_change_id FROM streets s ANTI JOIN last_changes USING (log_nu)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, received_at, change_kind), change_id
FROM last_changes WHERE change_kind <> 'DEL'
