-- uses: roster_rows, person_alert_summary
SELECT row_id, nome, nome_encontrado, id_pessoa, s.* EXCLUDE (individuo_id, n_events),
       CASE WHEN id_pessoa IS NULL THEN 'id_pessoa vazio na planilha (linkage não identificou)'
            WHEN individuo_id NOT IN (SELECT id FROM individuo)
              THEN 'id_pessoa não encontrado na base'
            WHEN esta_no_alerta THEN 'NO BANCO DE ALERTA'
            WHEN NOT esta_no_alerta THEN 'avaliado, sem alerta'
            ELSE 'encontrado, sem evento registrado' END AS status
FROM roster_rows LEFT JOIN person_alert_summary s USING (individuo_id)
