WITH steps AS (
    SELECT log_nu, change_id, nullif($code(cep), 0) AS cep, $label(c) AS logradouro, changed_at AS valid_from,
           lead(changed_at) OVER street AS valid_to, lead(change_id) OVER street AS ended_by,
           change_kind, row_number() OVER street AS step_no
    FROM usable_changes c
    WINDOW street AS (PARTITION BY log_nu ORDER BY changed_at, change_id)
), base AS (
    SELECT DISTINCT log_nu, nullif($code(cep), 0) AS cep, $label(s) AS logradouro
    FROM streets s WHERE log_nu IS NOT NULL
)
SELECT * EXCLUDE (change_kind, step_no) FROM steps WHERE change_kind <> 'DEL'
UNION ALL
SELECT b.log_nu, NULL, b.cep, b.logradouro, NULL, f.valid_from, f.change_id
FROM base b LEFT JOIN steps f ON f.log_nu = b.log_nu AND f.step_no = 1
