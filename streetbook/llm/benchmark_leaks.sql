WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
worded AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
item_windows AS (
    SELECT
        id::VARCHAR AS item,
        least(len(words), 10) AS size,
        unnest([words[i + 1 : i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS run
    FROM worded
    WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT
        id,
        size,
        unnest(range(len(words) - size + 1)) AS place,
        unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS run
    FROM worded, (SELECT DISTINCT size FROM item_windows)
    WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT id, item, unnest(range(place, place + size)) AS word
        FROM document_windows JOIN item_windows USING (size, run)
    )
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
