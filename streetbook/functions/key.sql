-- Numeric text that is a whole number.
CASE WHEN $number($1) % 1 = 0 THEN TRY_CAST($number($1) AS BIGINT) END
