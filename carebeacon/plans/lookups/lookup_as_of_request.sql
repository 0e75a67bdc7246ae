-- uses: lookup_relations
WITH owners AS (
    SELECT request_id, request_ts, count(DISTINCT individuo_id) AS n, min(individuo_id) AS person
    FROM asked_pairs JOIN individuo_identificador USING (tipo_identificador, valor_identificador)
    WHERE valor_identificador <> '' AND created_at <= request_ts
    GROUP BY ALL
),
visible_best AS (
    SELECT DISTINCT ON (request_id) request_id, metodo_identificacao,
           strftime(e.data_identificacao, '%Y-%m-%d') AS data_identificacao,
           banco_origem_identificacao, id_registro_identificacao
    FROM owners JOIN alertable_events e ON individuo_id = person AND created_at <= request_ts
    WHERE n = 1 AND tipo_evento = 'violencia'
    ORDER BY priority, e.data_identificacao DESC, id_registro_identificacao DESC NULLS LAST,
             banco_origem_identificacao NULLS LAST, metodo_identificacao
),
answers AS (
    SELECT request_id,
           CASE WHEN pares IS NULL THEN 'invalid' WHEN n IS NULL THEN 'unknown'
                WHEN n > 1 THEN 'conflict'
                WHEN metodo_identificacao IS NULL THEN 'no_event' ELSE 'related' END AS outcome,
           if(outcome IN ('invalid', 'conflict'), NULL, outcome = 'related') AS relacionado,
           b.* EXCLUDE (request_id)
    FROM consulta
    LEFT JOIN valid_lookups USING (request_id)
    LEFT JOIN owners USING (request_id)
    LEFT JOIN visible_best b USING (request_id)
)
SELECT *,
       request_id IN (SELECT request_id FROM (FROM answers EXCEPT FROM lookup_relations)) AS changed
FROM answers
