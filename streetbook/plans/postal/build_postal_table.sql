SELECT * FROM (
    SELECT nullif(s.cep, 0) AS cep, logradouro, complemento_logradouro, nome_bairro, nome_localidade,
           desc_localidade, nullif(l.municipio_ibge, 0) AS municipio_ibge, uf
    FROM clean_streets s
    LEFT JOIN clean_localities l ON l.cod_localidade = s.cod_localidade
    LEFT JOIN clean_neighbourhoods n ON n.cod_bairro = s.cod_bairro
)
WHERE coalesce(cep, municipio_ibge) IS NOT NULL
   OR coalesce(logradouro, complemento_logradouro, nome_bairro, nome_localidade, desc_localidade, uf) IS NOT NULL
