-- uses: violence_alerts
SELECT tipo_identificador, valor_identificador, individuo_id, a.* EXCLUDE (individuo_id)
FROM individuo_identificador LEFT JOIN violence_alerts a USING (individuo_id)
WHERE valor_identificador <> ''
