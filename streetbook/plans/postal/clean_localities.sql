SELECT DISTINCT cod_localidade, nome_localidade, municipio_ibge, desc_localidade FROM typed_localities
