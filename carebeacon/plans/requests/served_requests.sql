-- uses: judged_requests, parse_request_bodies, violence_alerts
WITH routed AS (
    SELECT j.*, b.identificadores,
           CASE WHEN status <> 200 THEN 'refused' WHEN detail = 'Exempt' THEN 'exempt'
                WHEN NOT regexp_full_match(url_path, '/api/v1/relacao/[^/]+') THEN 'no_route'
                WHEN http_method <> 'POST' THEN 'wrong_method'
                WHEN url_path <> '/api/v1/relacao/violencia' OR error IS NOT NULL THEN 'invalid'
           END AS stopped
    FROM judged_requests j LEFT JOIN parse_request_bodies b USING (request_id)
),
owners AS (
    SELECT request_id, list(DISTINCT individuo_id) AS people
    FROM (SELECT request_id, unnest(identificadores) AS pair FROM routed WHERE stopped IS NULL)
    JOIN individuo_identificador
        ON tipo_identificador = pair.tipo AND valor_identificador = pair.valor
    WHERE valor_identificador <> ''
    GROUP BY request_id
)
SELECT request_id, received_at, api_key, identificadores, a.individuo_id,
       CASE WHEN stopped IS NOT NULL THEN stopped WHEN people IS NULL THEN 'unknown'
            WHEN len(people) > 1 THEN 'conflict'
            WHEN a.individuo_id IS NULL THEN 'no_event' ELSE 'related' END AS outcome,
       CASE outcome WHEN 'refused' THEN r.status WHEN 'no_route' THEN 404
                    WHEN 'wrong_method' THEN 405 WHEN 'invalid' THEN 422
                    WHEN 'conflict' THEN 409 ELSE 200 END AS status,
       if(outcome IN ('related', 'no_event', 'unknown'), outcome = 'related', NULL) AS relacionado,
       metodo_identificacao, strftime(data_identificacao, '%Y-%m-%d') AS data_identificacao,
       banco_origem_identificacao, id_registro_identificacao
FROM routed r
LEFT JOIN owners USING (request_id)
LEFT JOIN violence_alerts a ON people = [a.individuo_id]
