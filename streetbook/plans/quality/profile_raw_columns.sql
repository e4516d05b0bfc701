WITH cells AS (
    SELECT 'streets' AS table_name, * FROM streets UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'neighbourhoods', * FROM neighbourhoods UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'localities', * FROM localities UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), commonest AS (
    SELECT table_name, column_name, cell AS top_value, count(*) AS top_count
    FROM cells WHERE cell IS NOT NULL GROUP BY table_name, column_name, cell
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY top_count DESC, top_value) = 1
)
SELECT * FROM (
    SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
           count(DISTINCT cell) AS n_distinct, count($key(cell)) AS n_whole, max(length(cell))::INT AS max_length
    FROM cells GROUP BY ALL
) LEFT JOIN commonest USING (table_name, column_name)
