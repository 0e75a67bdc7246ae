-- uses: judged_requests
SELECT time_bucket(INTERVAL 5 MINUTES, received_at) AS window_start,
       coalesce(api_key, '') AS api_key, count(*) AS requests,
       count(*) FILTER (status IN (401, 403)) AS refused,
       count(*) FILTER (detail = 'Unauthorized') AS unauthorized,
       count(*) FILTER (detail = 'Stale request') AS stale,
       count(*) FILTER (detail = 'Invalid signature') AS bad_signature
FROM judged_requests WHERE detail <> 'Exempt'
GROUP BY 1, 2 HAVING refused > 0
