SELECT cep, $fold(uf) AS uf, $fold(nome_localidade) AS locality, $fold(logradouro) AS street,
       $fold(nome_bairro) AS neighbourhood, $stretch(complemento_logradouro) AS stretch
FROM build_postal_table
