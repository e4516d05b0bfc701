SELECT dimension, key_value, min(name) AS place_name
FROM places ANTI JOIN street_keys USING (dimension, key_value)
GROUP BY ALL
