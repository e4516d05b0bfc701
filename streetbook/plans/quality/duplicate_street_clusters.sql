WITH RECURSIVE entries AS (
    SELECT *, $fold(logradouro) AS label FROM clean_streets WHERE length(label) >= 10
), links AS (
    SELECT DISTINCT a.cod_logradouro AS id, b.cod_logradouro AS other
    FROM entries a JOIN entries b USING (cod_localidade, cod_bairro)
    WHERE a.cod_logradouro <> b.cod_logradouro
      AND a.complemento_logradouro IS NOT DISTINCT FROM b.complemento_logradouro
      AND levenshtein(a.label, b.label) <= 1
), reachable AS (
    SELECT id, id AS other FROM links
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id AS cod_logradouro, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY id
