-- uses: lookup_responses
WITH resolved AS (SELECT * FROM lookup_responses WHERE outcome IN ('related', 'no_event')),
starts AS (
    SELECT individuo_id, request_ts AS first_ts FROM resolved
    QUALIFY coalesce(request_ts > INTERVAL 30 MINUTES + lag(request_ts)
                     OVER (PARTITION BY individuo_id ORDER BY request_ts), true)
)
SELECT r.individuo_id, first_ts, max(request_ts) AS last_ts, count(*) AS lookups,
       bool_or(outcome = 'related') AS alerted
FROM resolved r ASOF JOIN starts s ON s.individuo_id = r.individuo_id AND r.request_ts >= s.first_ts
GROUP BY ALL
