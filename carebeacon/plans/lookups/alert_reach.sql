-- uses: lookup_responses
WITH counted AS (
    SELECT a.metodo_identificacao, CAST(year(a.data_identificacao) AS INTEGER) AS event_year,
           count(DISTINCT a.individuo_id) AS people,
           count(DISTINCT a.individuo_id) FILTER (a.individuo_id IN (
               SELECT individuo_id FROM individuo_identificador WHERE valor_identificador <> ''))
               AS reachable,
           count(DISTINCT r.individuo_id) AS reached, count(r.request_id) AS lookups
    FROM violence_alerts a LEFT JOIN lookup_responses r ON r.individuo_id = a.individuo_id
    GROUP BY 1, 2
)
SELECT *, ((20000 * reached + people) // (2 * people)) / 100 AS reach_pct FROM counted
