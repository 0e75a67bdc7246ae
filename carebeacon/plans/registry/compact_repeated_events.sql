SELECT first(id ORDER BY created_at, id) AS id, individuo_id,
       min(created_at) AT TIME ZONE 'UTC' AS created_at, count(*) AS copies
FROM individuo_evento e
GROUP BY individuo_id, tipo_evento, metodo_identificacao, data_identificacao, gera_alerta,
         if(coalesce(banco_origem_identificacao, id_registro_identificacao) IS NULL, NULL, e.id)
