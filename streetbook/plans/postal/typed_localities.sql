SELECT $key(loc_nu) AS cod_localidade,
       $one_line(loc_no) AS nome_localidade,
       $code(mun_nu) AS municipio_ibge,
       CASE loc_in_tipo_loc WHEN 'M' THEN 'MUNICIPIO' WHEN 'D' THEN 'DISTRITO' WHEN 'P' THEN 'POVOADO' END
           AS desc_localidade,
       $code(cep) AS own_cep,
       ufe_sg
FROM localities
