SELECT $key(bai_nu) AS cod_bairro, $one_line(loc_nu) AS cod_localidade, $one_line(bai_no) AS nome_bairro
FROM neighbourhoods
