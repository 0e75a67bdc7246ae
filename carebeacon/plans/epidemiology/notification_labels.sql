-- The columns of notification_risk_model that do not come from the model.
-- uses: cohort_people, detected_events
SELECT id_pessoa, id_pessoa % 5 = 0 AS held_out,
       count(*) FILTER (metodo_identificacao = 'notificacao_sinan'
                        AND data_identificacao >= DATE '2026-01-01') > 0 AS label,
       count(*) FILTER (data_identificacao < DATE '2026-01-01') AS earlier_events
FROM cohort_people LEFT JOIN detected_events USING (id_pessoa)
WHERE first_day < DATE '2026-01-01'
GROUP BY id_pessoa
