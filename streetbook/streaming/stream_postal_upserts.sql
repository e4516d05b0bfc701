SELECT * FROM (
    SELECT log_nu, change_id, nullif($code(c.cep), 0) AS cep, $label(c) AS logradouro,
           $one_line(log_complemento) AS complemento_logradouro, nome_bairro, nome_localidade, desc_localidade,
           nullif(l.municipio_ibge, 0) AS municipio_ibge, $one_line(ufe_sg) AS uf
    FROM last_changes c
    LEFT JOIN clean_localities l ON l.cod_localidade = $key(c.loc_nu)
    LEFT JOIN clean_neighbourhoods n ON n.cod_bairro = $key(c.bai_nu_ini)
    WHERE change_kind <> 'DEL'
)
WHERE coalesce(cep, municipio_ibge) IS NOT NULL
   OR coalesce(logradouro, complemento_logradouro, nome_bairro, nome_localidade, desc_localidade, uf) IS NOT NULL
