SELECT request_id, r.cep, l.cep AS nearest_cep, l.nome_localidade, l.uf
FROM enrich_addresses r LEFT JOIN code_lookup l ON l.cep // 1000 = r.cep // 1000
WHERE lookup_status = 'unknown'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(l.cep - r.cep), l.cep) = 1
