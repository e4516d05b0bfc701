WITH stretches AS (
    SELECT uf, locality, street, cep, greatest(stretch.first_no, 1) AS first_no,
           coalesce(stretch.last_no, 999999999) AS last_no, stretch.side AS side
    FROM folded_postal_rows WHERE stretch IS NOT NULL AND cep IS NOT NULL
), beginnings AS (
    SELECT DISTINCT uf, locality, street, first_no + step AS house_number
    FROM (SELECT *, unnest([0, 1]) AS step FROM stretches)
    WHERE house_number <= last_no AND side IN ('both', if(house_number % 2 = 0, 'even', 'odd'))
)
SELECT uf, locality, street, house_number, count(DISTINCT cep) AS n_codes, min(cep) AS first_cep
FROM beginnings JOIN stretches USING (uf, locality, street)
WHERE house_number BETWEEN first_no AND last_no AND side IN ('both', if(house_number % 2 = 0, 'even', 'odd'))
GROUP BY ALL
HAVING n_codes > 1
