-- uses: judged_requests
SELECT request_id, first(request_id) OVER uses AS first_request_id,
       (epoch_us(received_at) - epoch_us(first(received_at) OVER uses)) // 1000 AS delay_ms,
       api_key <> first(api_key) OVER uses AS other_key
FROM judged_requests WHERE detail = 'OK'
WINDOW uses AS (PARTITION BY x_signature ORDER BY received_at, request_id)
QUALIFY request_id <> first_request_id
