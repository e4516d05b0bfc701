WITH entries AS (
    SELECT uf, locality, street, count(request_id) AS n_requests
    FROM (SELECT DISTINCT uf, locality, street FROM folded_postal_rows)
    LEFT JOIN normalize_addresses USING (uf, locality, street)
    WHERE uf || locality || street IS NOT NULL
    GROUP BY ALL
), beginnings AS (
    SELECT DISTINCT uf, locality, street, n_requests,
           unnest([left(word, n) FOR n IN range(1, length(word) + 1) IF n >= 3 OR n = length(word)]) AS typed_text
    FROM (SELECT *, unnest(string_split(street, ' ')) AS word FROM entries)
)
SELECT uf, locality, typed_text,
       row_number() OVER (PARTITION BY uf, locality, typed_text ORDER BY n_requests DESC, street)::INT AS suggestion_rank,
       street, n_requests
FROM beginnings
QUALIFY suggestion_rank <= 5
