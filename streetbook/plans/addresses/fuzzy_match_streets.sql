WITH closest AS (
    SELECT uf, locality, r.street, p.street AS matched_street, levenshtein(r.street, p.street)::INT AS edit_distance
    FROM (SELECT DISTINCT uf, locality, street FROM normalize_addresses) r
    JOIN (SELECT DISTINCT uf, locality, street FROM folded_postal_rows) p USING (uf, locality)
    WHERE CASE WHEN abs(length(r.street) - length(p.street)) <= 2 THEN edit_distance <= 2 END
    QUALIFY row_number() OVER (PARTITION BY uf, locality, r.street ORDER BY edit_distance, matched_street) = 1
)
SELECT request_id, matched_street, edit_distance FROM normalize_addresses JOIN closest USING (uf, locality, street)
