SELECT uf, (row_number() OVER (PARTITION BY uf ORDER BY n_localities DESC, street_name))::INT AS name_rank,
       street_name, n_localities
FROM (
    SELECT $fold(ufe_sg) AS uf, $fold(log_no) AS street_name, count(DISTINCT $key(loc_nu)) AS n_localities
    FROM streets GROUP BY ALL
)
WHERE uf IS NOT NULL AND street_name IS NOT NULL AND n_localities > 0
QUALIFY name_rank <= 10
