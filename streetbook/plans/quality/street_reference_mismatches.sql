WITH s AS (SELECT log_nu, ufe_sg, $key(loc_nu) AS locality, $key(bai_nu_ini) AS neighbourhood FROM streets),
     l AS (SELECT ufe_sg, $key(loc_nu) AS locality FROM localities),
     n AS (SELECT ufe_sg, $key(loc_nu) AS locality, $key(bai_nu) AS neighbourhood FROM neighbourhoods)
SELECT * FROM (
    SELECT log_nu, 'locality_state' AS check_name, s.ufe_sg AS street_value, l.ufe_sg AS other_value
    FROM s JOIN l USING (locality)
    UNION SELECT log_nu, 'neighbourhood_state', s.ufe_sg, n.ufe_sg FROM s JOIN n USING (neighbourhood)
    UNION SELECT log_nu, 'neighbourhood_locality', s.locality::VARCHAR, n.locality::VARCHAR
    FROM s JOIN n USING (neighbourhood)
)
WHERE street_value <> other_value
