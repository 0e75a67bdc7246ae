SELECT endpoint, coalesce(metodo_identificacao, 'n_a') AS metodo_identificacao, dia,
       total_chamadas AS calls, respostas_positivas AS hits
FROM metricas_diarias_endpoint
WHERE tipo_evento = 'violencia' AND dia >= DATE '2026-03-09'
