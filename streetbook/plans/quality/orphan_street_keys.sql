SELECT dimension, raw_key,
       CASE WHEN raw_key IS NULL THEN 'missing' WHEN key_value IS NULL THEN 'unparsable' ELSE 'unmatched' END AS reason,
       count(*) AS n_rows
FROM (SELECT 'localities' AS dimension, loc_nu AS raw_key, $key(loc_nu) AS key_value FROM streets
      UNION ALL SELECT 'neighbourhoods', bai_nu_ini, $key(bai_nu_ini) FROM streets)
ANTI JOIN places USING (dimension, key_value)
GROUP BY ALL
