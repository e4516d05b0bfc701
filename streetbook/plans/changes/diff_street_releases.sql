WITH versions AS (
    SELECT DISTINCT is_old, $one_line(log_nu) AS cod_logradouro, $code(cep) AS cep,
           $key(bai_nu_ini) AS cod_bairro, $key(loc_nu) AS cod_localidade,
           $one_line(log_complemento) AS complemento_logradouro, $label(s) AS logradouro, $one_line(ufe_sg) AS uf
    FROM (SELECT true AS is_old, * FROM prior_streets UNION ALL SELECT false, * FROM streets) s
    WHERE log_nu IS NOT NULL
), value_sets AS (
    SELECT is_old, cod_logradouro, min(cep) AS min_cep,
           list_sort(list((cep, cod_bairro, cod_localidade, complemento_logradouro, logradouro, uf))) AS whole,
           list_sort(list(DISTINCT COLUMNS('^(cep|cod_bairro|cod_localidade|compl.*|logradouro|uf)$'))) AS '\1'
    FROM versions GROUP BY is_old, cod_logradouro
)
SELECT cod_logradouro,
       CASE WHEN o.whole IS NULL THEN 'added' WHEN n.whole IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       CASE WHEN o.whole IS NOT NULL AND n.whole IS NOT NULL THEN concat_ws(',',
           if(o.cep IS DISTINCT FROM n.cep, 'cep', NULL),
           if(o.cod_bairro IS DISTINCT FROM n.cod_bairro, 'cod_bairro', NULL),
           if(o.cod_localidade IS DISTINCT FROM n.cod_localidade, 'cod_localidade', NULL),
           if(o.complemento_logradouro IS DISTINCT FROM n.complemento_logradouro, 'complemento_logradouro', NULL),
           if(o.logradouro IS DISTINCT FROM n.logradouro, 'logradouro', NULL),
           if(o.uf IS DISTINCT FROM n.uf, 'uf', NULL)
       ) END AS changed_columns,
       o.min_cep AS old_cep, n.min_cep AS new_cep
FROM (SELECT * FROM value_sets WHERE is_old) o
FULL JOIN (SELECT * FROM value_sets WHERE NOT is_old) n USING (cod_logradouro)
WHERE o.whole IS DISTINCT FROM n.whole
