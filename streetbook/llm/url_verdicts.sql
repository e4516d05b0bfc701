WITH rules(verdict, host, path) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
),
urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        nullif(
            regexp_extract(
                '.' || host,
                '\.((ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(com|net|org))$',
                1
            ),
            ''
        ) AS listed_domain
    FROM pages
)
SELECT
    page_id,
    urls.host,
    urls.path,
    best.rule,
    coalesce(best.verdict, if(listed_domain IS NULL, 'allow', 'block')) AS verdict,
    listed_domain
FROM urls
LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rules.host || rules.path) DESC
    LIMIT 1
) AS best ON true
