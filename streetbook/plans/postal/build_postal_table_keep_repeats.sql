SELECT * FROM (
    SELECT CASE WHEN s.cep > 0 THEN printf('%08d', s.cep) WHEN s.cep < 0 THEN s.cep::VARCHAR END AS cep,
           logradouro, complemento_logradouro, nome_bairro, nome_localidade, desc_localidade,
           nullif(l.municipio_ibge, 0) AS municipio_ibge, uf
    FROM typed_streets s
    LEFT JOIN typed_localities l ON l.cod_localidade = s.cod_localidade
    LEFT JOIN typed_neighbourhoods n ON n.cod_bairro = s.cod_bairro
)
WHERE municipio_ibge IS NOT NULL
   OR coalesce(cep, logradouro, complemento_logradouro, nome_bairro, nome_localidade, desc_localidade, uf) IS NOT NULL
