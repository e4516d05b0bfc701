SELECT request_id, if(r.cep IS NULL, 'no_code', coalesce(code_level, 'unknown')) AS lookup_status, r.cep,
       l.* EXCLUDE (cep, code_level)
FROM normalize_addresses r LEFT JOIN code_lookup l ON l.cep = r.cep
