SELECT endpoint, tipo_evento, coalesce(metodo_identificacao, 'n_a') AS metodo_identificacao, dia,
       CAST(sum(total_chamadas) AS BIGINT) AS total_chamadas,
       CAST(sum(respostas_positivas) AS BIGINT) AS respostas_positivas,
       max(updated_at) AT TIME ZONE 'UTC' AS updated_at
FROM metricas_diarias_endpoint GROUP BY 1, 2, 3, 4
