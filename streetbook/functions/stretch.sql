-- The bounds and side of a complement that is a stretch of house numbers; otherwise null.
CASE WHEN regexp_full_match(
    lower(trim($1, ' ')),
    '(- até \d{1,9}|- de \d{1,9} a \d{1,9}|- de \d{1,9} ao fim)( - lado (par|ímpar))?|- lado (par|ímpar)'
) THEN struct_pack(
    first_no := coalesce(TRY_CAST(regexp_extract(lower($1), 'de (\d+)', 1) AS BIGINT), 1),
    last_no := TRY_CAST(regexp_extract(lower($1), '(até|\d a) (\d+)', 2) AS BIGINT),
    side := CASE regexp_extract(lower($1), 'lado (par|ímpar)', 1)
        WHEN 'par' THEN 'even' WHEN 'ímpar' THEN 'odd' ELSE 'both' END
) END
