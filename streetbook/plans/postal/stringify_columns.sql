SELECT * REPLACE ($code(cep) AS cep)
FROM (
    SELECT regexp_replace(COLUMNS('(.*)')::VARCHAR, '^\n$', '') AS '\1'
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at,
                          make_timestamp(epoch_us(received_at)) AS received_at)
        FROM street_changes
    )
)
