SELECT * FROM (
    SELECT *, 'street' AS code_level FROM build_postal_table
    UNION ALL
    SELECT own_cep, NULL, NULL, NULL, nome_localidade, desc_localidade, nullif(municipio_ibge, 0), ufe_sg, 'locality'
    FROM typed_localities
    WHERE NOT EXISTS (SELECT 1 FROM build_postal_table WHERE cep = own_cep)
)
WHERE cep BETWEEN 1 AND 99999999
QUALIFY row_number() OVER (
    PARTITION BY cep
    ORDER BY uf, nome_localidade, nome_bairro, logradouro, complemento_logradouro, desc_localidade, municipio_ibge
) = 1
