WITH prior_clean AS (
    SELECT DISTINCT $code(cep) AS cep, $label(s) AS logradouro, $one_line(log_complemento) AS complemento_logradouro,
           $one_line(ufe_sg) AS uf, $one_line(log_nu) AS id, $key(bai_nu_ini) AS cod_bairro,
           $key(loc_nu) AS cod_localidade
    FROM prior_streets s
), prior_table AS (
    SELECT nullif(s.cep, 0) AS cep, logradouro, complemento_logradouro, nome_bairro, nome_localidade,
           desc_localidade, nullif(l.municipio_ibge, 0) AS municipio_ibge, uf
    FROM prior_clean s
    LEFT JOIN clean_localities l ON l.cod_localidade = s.cod_localidade
    LEFT JOIN clean_neighbourhoods n ON n.cod_bairro = s.cod_bairro
)
SELECT * EXCLUDE (is_old), count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_after
FROM (SELECT *, true AS is_old FROM prior_table UNION ALL SELECT *, false FROM build_postal_table)
WHERE coalesce(cep, municipio_ibge) IS NOT NULL
   OR coalesce(logradouro, complemento_logradouro, nome_bairro, nome_localidade, desc_localidade, uf) IS NOT NULL
GROUP BY ALL
HAVING n_before <> n_after
