-- uses: best_alert_event
WITH flipped AS (
    SELECT DISTINCT ON (individuo_id, tipo_evento) * FROM individuo_evento
    WHERE metodo_identificacao <> 'n_a'
    ORDER BY metodo_identificacao <> 'notificacao_sinan',
             metodo_identificacao <> 'modelo_semantica_explicita', data_identificacao DESC,
             id_registro_identificacao DESC NULLS LAST, banco_origem_identificacao NULLS LAST,
             metodo_identificacao
)
SELECT individuo_id, tipo_evento,
       CASE WHEN o.metodo_identificacao = n.metodo_identificacao THEN 'other_event'
            WHEN o.metodo_identificacao IS NULL THEN 'new_alert' ELSE 'other_method' END AS change,
       o.metodo_identificacao AS old_method, o.data_identificacao AS old_date,
       n.metodo_identificacao AS new_method, n.data_identificacao AS new_date
FROM flipped n LEFT JOIN best_alert_event o USING (individuo_id, tipo_evento)
WHERE old_method IS DISTINCT FROM new_method OR old_date IS DISTINCT FROM new_date
   OR o.banco_origem_identificacao IS DISTINCT FROM n.banco_origem_identificacao
   OR o.id_registro_identificacao IS DISTINCT FROM n.id_registro_identificacao
