-- uses: lookup_owners, violence_alerts
SELECT request_id, c.request_ts AT TIME ZONE 'UTC' AS request_ts, c.endpoint, c.tipo_evento,
       if(len(individuos) = 1, individuos[1], NULL) AS individuo_id,
       CASE WHEN v.pares IS NULL THEN 'invalid' WHEN individuos IS NULL THEN 'unknown'
            WHEN len(individuos) > 1 THEN 'conflict'
            WHEN a.individuo_id IS NULL THEN 'no_event' ELSE 'related' END AS outcome,
       if(outcome IN ('invalid', 'conflict'), NULL, outcome = 'related') AS relacionado,
       metodo_identificacao, strftime(data_identificacao, '%Y-%m-%d') AS data_identificacao,
       banco_origem_identificacao, id_registro_identificacao
FROM consulta c
LEFT JOIN valid_lookups v USING (request_id)
LEFT JOIN lookup_owners USING (request_id)
LEFT JOIN violence_alerts a ON individuos = [a.individuo_id]
