WITH owners AS (
    SELECT cep, min(cod_localidade) AS cod_localidade FROM clean_streets
    WHERE cep > 0 AND cod_localidade IS NOT NULL GROUP BY cep
)
SELECT min(cep) AS first_cep, max(cep) AS last_cep, cod_localidade, count(*) AS n_codes
FROM (
    SELECT *, row_number() OVER (ORDER BY cep) - row_number() OVER (PARTITION BY cod_localidade ORDER BY cep) AS run
    FROM owners
)
GROUP BY cod_localidade, run
