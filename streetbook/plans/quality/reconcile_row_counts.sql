WITH joined AS (
    SELECT s.uf FROM clean_streets s
    LEFT JOIN clean_localities l ON l.cod_localidade = s.cod_localidade
    LEFT JOIN clean_neighbourhoods n ON n.cod_bairro = s.cod_bairro
), stages AS (
    SELECT uf, 'raw' AS stage FROM typed_streets
    UNION ALL SELECT uf, 'distinct' FROM clean_streets
    UNION ALL SELECT uf, 'no locality' FROM clean_streets ANTI JOIN clean_localities USING (cod_localidade)
    UNION ALL SELECT uf, 'no neighbourhood' FROM clean_streets ANTI JOIN clean_neighbourhoods USING (cod_bairro)
    UNION ALL SELECT uf, 'joined' FROM joined
    UNION ALL SELECT uf, 'output' FROM build_postal_table
)
SELECT uf,
       count(*) FILTER (stage = 'raw') AS n_raw,
       count(*) FILTER (stage = 'distinct') AS n_distinct,
       count(*) FILTER (stage = 'no locality') AS n_no_locality,
       count(*) FILTER (stage = 'no neighbourhood') AS n_no_neighbourhood,
       count(*) FILTER (stage = 'joined') - count(*) FILTER (stage = 'distinct') AS n_multiplied,
       count(*) FILTER (stage = 'joined') - count(*) FILTER (stage = 'output') AS n_dropped,
       count(*) FILTER (stage = 'output') AS n_output
FROM stages GROUP BY uf
