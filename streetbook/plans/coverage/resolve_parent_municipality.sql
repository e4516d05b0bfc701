WITH RECURSIVE towns AS (
    SELECT $key(loc_nu) AS id, min($code(mun_nu)) FILTER ($code(mun_nu) > 0) AS code, min($key(loc_nu_sub)) AS parent
    FROM localities WHERE id IS NOT NULL GROUP BY id
), walks AS (
    SELECT id AS origin, *, [id] AS seen FROM towns
    UNION ALL
    SELECT origin, t.*, list_append(seen, t.id)
    FROM walks w JOIN towns t ON t.id = w.parent WHERE w.code IS NULL AND NOT list_contains(seen, t.id)
)
SELECT origin AS cod_localidade,
       CASE WHEN code IS NOT NULL THEN 'resolved' WHEN list_contains(seen, parent) THEN 'cycle' ELSE 'dead_end' END
           AS outcome,
       code AS municipio_ibge, if(code IS NULL, NULL, id) AS source_localidade,
       if(code IS NULL, NULL, len(seen) - 1)::INT AS hops
FROM walks
QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY origin)
