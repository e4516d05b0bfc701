WITH fitting AS (
    SELECT request_id, p.cep
    FROM normalize_addresses JOIN folded_postal_rows p USING (uf, locality, street)
    WHERE stretch IS NULL OR house_number IS NULL
       OR (house_number BETWEEN stretch.first_no AND coalesce(stretch.last_no, house_number)
           AND stretch.side IN ('both', if(house_number % 2 = 0, 'even', 'odd')))
)
SELECT request_id, count(DISTINCT f.cep) AS n_codes, if(n_codes = 1, min(f.cep), NULL) AS found_cep
FROM normalize_addresses LEFT JOIN fitting f USING (request_id)
GROUP BY request_id
