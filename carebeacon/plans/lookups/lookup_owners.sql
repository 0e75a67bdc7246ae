-- uses: asked_pairs
SELECT request_id, list(DISTINCT individuo_id ORDER BY individuo_id) AS individuos
FROM asked_pairs JOIN individuo_identificador USING (tipo_identificador, valor_identificador)
WHERE valor_identificador <> ''
GROUP BY request_id
