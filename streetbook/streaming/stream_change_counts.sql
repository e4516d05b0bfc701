SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, ufe_sg,
       count(*) FILTER (change_kind = 'INS') AS n_inserts,
       count(*) FILTER (change_kind = 'UPD') AS n_updates,
       count(*) FILTER (change_kind = 'DEL') AS n_deletes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late
FROM usable_changes GROUP BY ALL
