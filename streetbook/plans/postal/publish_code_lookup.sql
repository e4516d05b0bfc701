SELECT * REPLACE (printf('%08d', cep) AS cep) FROM code_lookup
