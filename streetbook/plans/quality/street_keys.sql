SELECT 'localities' AS dimension, cod_localidade AS key_value FROM clean_streets
UNION ALL
SELECT 'neighbourhoods', cod_bairro FROM clean_streets
