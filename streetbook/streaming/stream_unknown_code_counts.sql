SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (lookup_status = 'no_code') AS n_no_code,
       count(*) FILTER (lookup_status = 'unknown') AS n_unknown,
       n_unknown / nullif(n_requests - n_no_code, 0) AS unknown_share
FROM enrich_addresses JOIN (SELECT DISTINCT request_id, requested_at FROM address_requests) USING (request_id)
WHERE requested_at IS NOT NULL
GROUP BY hour_start
