SELECT *, (SELECT count(*) FROM street_keys k WHERE k.dimension = p.dimension AND k.key_value = p.key_value) AS n_streets
FROM (SELECT dimension, key_value, count(*) AS n_versions FROM places GROUP BY ALL HAVING n_versions > 1) p
