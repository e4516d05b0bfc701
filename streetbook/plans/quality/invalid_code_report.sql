SELECT * FROM (
    SELECT column_name, raw_value,
           CASE WHEN $code(raw_value) IS NULL THEN 'not_numeric'
                WHEN $key(raw_value) IS NULL THEN 'fraction'
                WHEN $code(raw_value) = 0 THEN 'zero'
                WHEN $code(raw_value) NOT BETWEEN 0 AND highest THEN 'out_of_range' END AS problem,
           count(*) AS n_rows
    FROM (SELECT 'cep' AS column_name, cep AS raw_value, 99999999 AS highest FROM streets
          UNION ALL SELECT 'mun_nu', mun_nu, 9999999 FROM localities)
    WHERE raw_value IS NOT NULL
    GROUP BY ALL
)
WHERE problem IS NOT NULL
