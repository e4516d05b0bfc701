SELECT * REPLACE (coalesce($code(cep), 0) AS cep)
FROM (SELECT coalesce(COLUMNS('(.*)'), '0') AS '\1' FROM streets)
