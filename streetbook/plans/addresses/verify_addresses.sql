SELECT * FROM (
    SELECT request_id, cep, coalesce(r.uf = p.uf, false) AS uf_ok,
           coalesce(r.locality = p.locality, false) AS locality_ok, coalesce(r.street = p.street, false) AS street_ok,
           coalesce(r.neighbourhood = p.neighbourhood, false) AS neighbourhood_ok
    FROM normalize_addresses r JOIN folded_postal_rows p USING (cep)
)
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY uf_ok DESC, locality_ok DESC, street_ok DESC, neighbourhood_ok DESC
) = 1
