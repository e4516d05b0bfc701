-- Numeric text cut toward zero.
TRY_CAST(trunc($number($1)) AS BIGINT)
