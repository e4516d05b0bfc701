WITH typed AS (
    SELECT r.* REPLACE (coalesce(matched_street, street) AS street)
    FROM normalize_addresses r LEFT JOIN fuzzy_match_streets USING (request_id)
), fitting AS (
    SELECT request_id, list(DISTINCT p.cep) AS codes
    FROM typed JOIN folded_postal_rows p USING (uf, locality, street)
    WHERE p.cep BETWEEN 1 AND 99999999
      AND (stretch IS NULL OR house_number IS NULL
           OR (house_number BETWEEN stretch.first_no AND coalesce(stretch.last_no, house_number)
               AND stretch.side IN ('both', if(house_number % 2 = 0, 'even', 'odd'))))
    GROUP BY request_id
), coded_places AS (
    SELECT cep, code_level, $fold(uf) AS uf, $fold(nome_localidade) AS locality FROM code_lookup
), towns AS (
    SELECT uf, locality, min(cep) AS town_cep FROM coded_places WHERE code_level = 'locality'
    GROUP BY ALL HAVING count(*) = 1
), judged AS (
    SELECT request_id,
           CASE WHEN list_contains(codes, typed.cep) THEN 'confirmed' WHEN len(codes) = 1 THEN 'found'
                WHEN town_cep IS NOT NULL THEN 'town' WHEN code_level IS NOT NULL THEN 'plausible'
                ELSE 'unresolved' END AS outcome,
           CASE outcome WHEN 'found' THEN codes[1] WHEN 'town' THEN town_cep WHEN 'unresolved' THEN NULL
                ELSE typed.cep END AS cep,
           street, house_number
    FROM typed LEFT JOIN fitting USING (request_id) LEFT JOIN towns USING (uf, locality)
    LEFT JOIN coded_places USING (cep, uf, locality)
)
SELECT *, if(cep IS NULL OR street IS NULL OR house_number IS NULL, request_id,
             min(request_id) OVER (PARTITION BY cep, street, house_number)) AS point_id
FROM judged
