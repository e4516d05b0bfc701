-- The label of a raw street row: its type and name, stripped and on one line.
nullif(replace(regexp_replace(
    concat_ws(' ', $1.tlo_tx, $1.log_no),
    '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'
), chr(10), ' '), '')
