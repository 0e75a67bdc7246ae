-- uses: served_requests
SELECT individuo_id, api_key, count(*) AS disclosures, min(received_at) AS first_at,
       max(received_at) AS last_at, count(DISTINCT CAST(received_at AS DATE)) AS active_days
FROM served_requests WHERE outcome = 'related'
GROUP BY ALL
