-- The value of numeric text, to 18 decimal places; otherwise null.
CASE WHEN regexp_full_match($1, '[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*')
     THEN TRY_CAST(regexp_replace($1, '[\t-\r ]', '', 'g') AS DECIMAL(38, 18)) END
