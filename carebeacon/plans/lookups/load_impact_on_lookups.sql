-- uses: lookup_responses, merge_identifiers, merge_events
WITH owners AS (
    SELECT request_id, count(DISTINCT individuo_id) AS n, min(individuo_id) AS person
    FROM asked_pairs
    JOIN (FROM individuo_identificador UNION ALL BY NAME FROM merge_identifiers)
        USING (tipo_identificador, valor_identificador)
    WHERE valor_identificador <> ''
    GROUP BY ALL
),
best AS (
    SELECT DISTINCT ON (individuo_id) *
    FROM (FROM individuo_evento UNION ALL BY NAME FROM merge_events)
    WHERE gera_alerta AND metodo_identificacao <> 'n_a' AND tipo_evento = 'violencia'
    ORDER BY metodo_identificacao <> 'notificacao_sinan',
             metodo_identificacao <> 'modelo_semantica_explicita', data_identificacao DESC,
             id_registro_identificacao DESC NULLS LAST, banco_origem_identificacao NULLS LAST,
             metodo_identificacao
)
SELECT coalesce(r.metodo_identificacao, r.outcome) AS old_answer,
       CASE WHEN r.outcome = 'invalid' THEN 'invalid' WHEN n IS NULL THEN 'unknown'
            WHEN n > 1 THEN 'conflict'
            ELSE coalesce(b.metodo_identificacao, 'no_event') END AS new_answer,
       count(*) AS lookups,
       count(*) FILTER (r.outcome = 'related' AND n = 1 AND
           [r.metodo_identificacao, r.data_identificacao, r.banco_origem_identificacao,
            r.id_registro_identificacao] IS DISTINCT FROM
           [b.metodo_identificacao, strftime(b.data_identificacao, '%Y-%m-%d'),
            b.banco_origem_identificacao, b.id_registro_identificacao]) AS event_changed
FROM lookup_responses r
LEFT JOIN owners USING (request_id)
LEFT JOIN best b ON b.individuo_id = person
GROUP BY 1, 2
