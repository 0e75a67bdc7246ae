-- uses: merge_events, blocked_event_corrections
WITH events AS (
    FROM (FROM individuo_evento UNION ALL BY NAME FROM merge_events)
    LEFT JOIN blocked_event_corrections
        USING (individuo_id, tipo_evento, metodo_identificacao, banco_origem_identificacao,
               id_registro_identificacao)
),
versions AS (
    SELECT individuo_id, tipo_evento, metodo_identificacao AS method,
           banco_origem_identificacao AS source, id_registro_identificacao AS record_id,
           unnest(['old', 'new']) AS side,
           unnest([data_identificacao, coalesce(latest_date, data_identificacao)]) AS day,
           unnest([gera_alerta, coalesce(latest_flag, gera_alerta)]) AS flag
    FROM events
),
best AS (
    SELECT DISTINCT ON (individuo_id, tipo_evento, side) * FROM versions
    WHERE flag AND method <> 'n_a'
    ORDER BY method <> 'notificacao_sinan', method <> 'modelo_semantica_explicita', day DESC,
             record_id DESC NULLS LAST, source NULLS LAST, method
),
touched AS (
    SELECT individuo_id, tipo_evento,
           count(*) FILTER (latest_date <> data_identificacao OR latest_flag <> gera_alerta)
               AS corrected_events
    FROM events WHERE latest_date IS NOT NULL GROUP BY ALL
)
SELECT touched.*,
       CASE WHEN (o.method, o.day, o.source, o.record_id)
                 IS NOT DISTINCT FROM (n.method, n.day, n.source, n.record_id) THEN 'unchanged'
            WHEN o.method IS NULL THEN 'gained' WHEN n.method IS NULL THEN 'lost'
            ELSE 'changed' END AS change,
       o.method AS old_method, o.day AS old_date, o.source AS old_source,
       o.record_id AS old_record_id,
       n.method AS new_method, n.day AS new_date, n.source AS new_source,
       n.record_id AS new_record_id
FROM touched
LEFT JOIN (FROM best WHERE side = 'old') o USING (individuo_id, tipo_evento)
LEFT JOIN (FROM best WHERE side = 'new') n USING (individuo_id, tipo_evento)
