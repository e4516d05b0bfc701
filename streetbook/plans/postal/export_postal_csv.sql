SELECT array_to_string(list_transform(
    [cep::VARCHAR, logradouro, complemento_logradouro, nome_bairro, nome_localidade, desc_localidade,
     municipio_ibge::VARCHAR, uf],
    lambda field: CASE WHEN regexp_matches(field, '[;"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                       ELSE coalesce(field, '') END
), ';') AS csv_record
FROM build_postal_table
