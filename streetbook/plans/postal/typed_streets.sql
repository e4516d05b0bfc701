SELECT $code(cep) AS cep,
       $label(s) AS logradouro,
       $one_line(log_complemento) AS complemento_logradouro,
       $one_line(ufe_sg) AS uf,
       $one_line(log_nu) AS cod_logradouro,
       $key(bai_nu_ini) AS cod_bairro,
       $key(loc_nu) AS cod_localidade
FROM streets s
