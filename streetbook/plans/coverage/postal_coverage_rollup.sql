SELECT CASE grouping(uf, nome_localidade) WHEN 0 THEN 'locality' WHEN 1 THEN 'state' ELSE 'total' END AS grain,
       uf, nome_localidade, count(*) AS n_rows, count(DISTINCT cep) AS n_codes,
       count(*) - count(cep) AS n_without_code, min(cep) AS min_cep, max(cep) AS max_cep,
       count(nome_bairro) / count(*) AS neighbourhood_share
FROM build_postal_table
GROUP BY ROLLUP (uf, nome_localidade)
HAVING count(*) > 0
