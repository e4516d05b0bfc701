WITH located AS (
    SELECT $code(cep) AS code, $key(loc_nu) AS cod_localidade
    FROM (SELECT cep, loc_nu FROM streets UNION ALL SELECT cep, loc_nu FROM localities)
), weighed AS (
    SELECT left(printf('%08d', code), 5) AS sector, municipio_ibge, 1 / count(*) OVER (PARTITION BY code) AS weight
    FROM (SELECT DISTINCT code, municipio_ibge FROM located JOIN resolve_parent_municipality USING (cod_localidade))
    WHERE code BETWEEN 1 AND 99999999 AND municipio_ibge IS NOT NULL
)
SELECT sector, municipio_ibge, count(*) AS n_codes,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY sector) AS share,
       row_number() OVER (PARTITION BY sector ORDER BY n_codes DESC, municipio_ibge) = 1 AS is_main
FROM weighed
GROUP BY sector, municipio_ibge
