SELECT request_id, r.cep, count(DISTINCT v.log_nu) AS n_streets,
       first(v.log_nu ORDER BY v.log_nu, v.logradouro) AS log_nu,
       first(v.logradouro ORDER BY v.log_nu, v.logradouro) AS logradouro
FROM normalize_addresses r
JOIN (SELECT DISTINCT request_id, requested_at FROM address_requests) USING (request_id)
LEFT JOIN street_versions v
       ON v.cep = r.cep
      AND coalesce(v.valid_from, '-infinity') <= requested_at AND coalesce(v.valid_to, 'infinity') > requested_at
WHERE requested_at IS NOT NULL AND r.cep IS NOT NULL
GROUP BY request_id, r.cep
