SELECT DISTINCT request_id,
       CASE WHEN regexp_full_match(digits, '[0-9]{7,8}') THEN nullif(digits::BIGINT, 0) END AS cep,
       $fold(typed_street) AS street,
       CASE WHEN house_no BETWEEN 1 AND 999999999 AND house_no = floor(house_no) THEN house_no::BIGINT END
           AS house_number,
       $fold(typed_neighbourhood) AS neighbourhood, $fold(typed_locality) AS locality, $fold(typed_uf) AS uf
FROM (SELECT *, translate(typed_cep, ' .-', '') AS digits FROM address_requests)
