-- uses: lookup_responses
SELECT endpoint, tipo_evento, coalesce(metodo_identificacao, 'n_a') AS metodo_identificacao,
       CAST(request_ts AS DATE) AS dia, count(*) AS total_chamadas,
       count(*) FILTER (outcome = 'related') AS respostas_positivas
FROM lookup_responses WHERE outcome <> 'invalid'
GROUP BY 1, 2, 3, 4
