-- uses: lookup_responses
WITH loads AS (
    SELECT DISTINCT individuo_id, data_identificacao AS happened,
           created_at AT TIME ZONE 'UTC' AS loaded
    FROM alertable_events WHERE tipo_evento = 'violencia'
)
SELECT request_id, individuo_id, request_ts,
       min(loaded) FILTER (happened <= CAST(request_ts AS DATE)
                           AND loaded <= request_ts + INTERVAL 720 HOURS) AS loaded_at
FROM lookup_responses JOIN loads USING (individuo_id)
GROUP BY 1, 2, 3
HAVING min(loaded) > request_ts AND loaded_at IS NOT NULL
