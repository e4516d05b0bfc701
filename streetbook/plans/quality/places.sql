SELECT * FROM (
    SELECT 'localities' AS dimension, cod_localidade AS key_value, nome_localidade AS name FROM clean_localities
    UNION ALL
    SELECT 'neighbourhoods', cod_bairro, nome_bairro FROM clean_neighbourhoods
)
WHERE key_value IS NOT NULL
