-- uses: request_signatures
WITH genuine AS (
    SELECT api_key, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS dia,
           epoch_seconds - floor(epoch(received_at)) AS ahead
    FROM request_signatures
    WHERE secret = 'demo-secret' AND x_signature = signature
      AND regexp_full_match(api_key, 'demo-key-[1-8]')
)
SELECT api_key, dia, count(*) AS requests, avg(ahead) AS mean_seconds_ahead,
       max(abs(ahead)) AS worst_seconds, count(*) FILTER (abs(ahead) > 150) AS near_limit,
       count(*) FILTER (abs(ahead) > 300) AS stale
FROM genuine GROUP BY ALL
