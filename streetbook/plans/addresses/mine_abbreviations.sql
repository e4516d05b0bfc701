WITH names AS (
    SELECT log_nu, string_split($fold(log_no_abrev), ' ') AS short_words, string_split($fold(label), ' ') AS full_words
    FROM (SELECT log_nu, log_no_abrev, $label(s) AS label FROM streets s WHERE log_nu IS NOT NULL)
), pairs AS (
    SELECT short_word, full_word, count(DISTINCT log_nu) AS n_streets
    FROM (SELECT log_nu, unnest(short_words) AS short_word, unnest(full_words) AS full_word
          FROM names WHERE len(short_words) = len(full_words))
    WHERE length(short_word) < length(full_word) AND full_word LIKE regexp_replace(short_word, '(.)', '\1%', 'g')
    GROUP BY ALL
)
SELECT *, n_streets / sum(n_streets) OVER (PARTITION BY short_word) AS share FROM pairs QUALIFY n_streets >= 5
