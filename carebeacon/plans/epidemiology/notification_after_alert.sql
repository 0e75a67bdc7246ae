-- uses: lookup_as_of_request, cohort_people, detected_events
WITH followed AS (
    SELECT DISTINCT ON (individuo_id) individuo_id, coalesce(metodo_identificacao, outcome) AS answer,
           CAST(request_ts AT TIME ZONE 'UTC' AS DATE) AS start
    FROM lookup_as_of_request
    JOIN asked_pairs USING (request_id)
    JOIN individuo_identificador USING (tipo_identificador, valor_identificador)
    JOIN cohort_people ON id_pessoa = individuo_id
    WHERE outcome IN ('related', 'no_event') AND valor_identificador <> ''
      AND created_at <= request_ts AND start <= DATE '2026-09-30'
    ORDER BY request_ts, request_id
),
leaving AS (
    SELECT individuo_id, answer, start, min(data_identificacao) AS notified_on
    FROM followed LEFT JOIN detected_events
        ON id_pessoa = individuo_id AND metodo_identificacao = 'notificacao_sinan'
        AND data_identificacao BETWEEN start AND DATE '2026-09-30'
    GROUP BY ALL
),
counted AS (
    SELECT answer, (coalesce(notified_on, DATE '2026-09-30') - start)::INT AS days,
           count(notified_on) AS notified, count(*) - count(notified_on) AS censored
    FROM leaving GROUP BY ALL
),
steps AS (
    SELECT answer, days,
           sum(notified + censored) OVER (PARTITION BY answer ORDER BY days DESC)::BIGINT AS at_risk,
           notified, censored
    FROM counted
)
SELECT *, 1 - product(1 - notified / at_risk) OVER (PARTITION BY answer ORDER BY days)
    AS notified_share
FROM steps
