WITH keyed AS (
    SELECT *, cep BETWEEN 1 AND 99999999 AS is_coded,
           coalesce(cod_localidade IN (SELECT cod_localidade FROM clean_localities), false) AS town_listed,
           coalesce(cod_bairro IN (SELECT cod_bairro FROM clean_neighbourhoods), false) AS quarter_listed
    FROM clean_streets
), givers AS (
    SELECT 'town' AS place, uf, cep, cod_localidade AS key FROM keyed WHERE is_coded AND town_listed
    UNION
    SELECT 'quarter', uf, cep, cod_bairro FROM keyed WHERE is_coded AND quarter_listed
), agreed AS (
    SELECT place, uf, gap, min(key) AS key
    FROM (
        SELECT * FROM (SELECT DISTINCT uf, cep AS gap FROM keyed WHERE is_coded AND NOT (town_listed AND quarter_listed))
        JOIN givers USING (uf)
        WINDOW around AS (PARTITION BY place, uf, gap)
        QUALIFY cep IN (max(cep) FILTER (cep <= gap) OVER around, min(cep) FILTER (cep >= gap) OVER around)
    )
    GROUP BY ALL HAVING min(cep) <= gap AND max(cep) >= gap AND count(DISTINCT key) = 1
)
SELECT * FROM (
    SELECT nullif(s.cep, 0) AS cep, logradouro, complemento_logradouro, nome_bairro, nome_localidade,
           desc_localidade, nullif(l.municipio_ibge, 0) AS municipio_ibge, s.uf,
           t.key IS NOT NULL AS locality_inferred, q.key IS NOT NULL AS neighbourhood_inferred
    FROM keyed s
    LEFT JOIN agreed t ON t.place = 'town' AND t.uf = s.uf AND t.gap = if(town_listed, NULL, s.cep)
    LEFT JOIN agreed q ON q.place = 'quarter' AND q.uf = s.uf AND q.gap = if(quarter_listed, NULL, s.cep)
    LEFT JOIN clean_localities l ON l.cod_localidade = coalesce(t.key, s.cod_localidade)
    LEFT JOIN clean_neighbourhoods n ON n.cod_bairro = coalesce(q.key, s.cod_bairro)
)
WHERE coalesce(cep, municipio_ibge) IS NOT NULL
   OR coalesce(logradouro, complemento_logradouro, nome_bairro, nome_localidade, desc_localidade, uf) IS NOT NULL
