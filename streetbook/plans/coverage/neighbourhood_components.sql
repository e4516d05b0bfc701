WITH RECURSIVE nodes AS (
    SELECT DISTINCT cod_bairro FROM clean_neighbourhoods WHERE cod_bairro IS NOT NULL
), crossings AS (
    SELECT * FROM (SELECT $key(bai_nu_ini) AS a, $key(bai_nu_fim) AS b FROM streets)
    WHERE a IN (SELECT * FROM nodes) AND b IN (SELECT * FROM nodes)
), links AS (
    SELECT a, b FROM crossings UNION SELECT b, a FROM crossings
), reachable AS (
    SELECT cod_bairro, cod_bairro AS other FROM nodes
    UNION
    SELECT cod_bairro, b FROM reachable JOIN links ON a = other
)
SELECT cod_bairro, min(other) AS area_id, count(*) AS area_size FROM reachable GROUP BY cod_bairro
