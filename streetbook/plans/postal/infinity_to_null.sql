SELECT request_id, typed_street,
       CASE WHEN house_no IS NULL OR isnan(house_no) THEN 0 ELSE nullif(house_no, 'inf'::DOUBLE) END AS house_no
FROM address_requests
