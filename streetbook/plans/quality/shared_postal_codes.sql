SELECT cep, count(*) AS n_rows, count(DISTINCT p) AS n_addresses, count(DISTINCT [logradouro]) AS n_labels,
       count(DISTINCT [uf, nome_localidade]) AS n_places
FROM build_postal_table p
WHERE cep IS NOT NULL
GROUP BY cep
HAVING n_addresses > 1
