WITH RECURSIVE live AS (
    SELECT DISTINCT cep FROM street_versions WHERE valid_to IS NULL AND cep IS NOT NULL
), retired AS (
    SELECT ended.cep, last(opened.cep ORDER BY opened.valid_from, opened.change_id) AS successor
    FROM street_versions ended JOIN street_versions opened ON opened.change_id = ended.ended_by
    WHERE ended.cep <> opened.cep AND ended.cep NOT IN (SELECT cep FROM live)
    GROUP BY ended.cep
), walks AS (
    SELECT cep AS old_cep, successor AS reached, [cep] AS seen FROM retired
    UNION ALL
    SELECT old_cep, successor, list_append(seen, reached)
    FROM walks JOIN retired ON cep = reached WHERE NOT list_contains(seen, reached)
)
SELECT cep AS old_cep, reached AS current_cep, len(seen)::INT AS hops
FROM retired LEFT JOIN (SELECT * FROM walks WHERE reached IN (SELECT cep FROM live)) ON old_cep = cep
