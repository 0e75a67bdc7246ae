-- uses: best_alert_event
SELECT * EXCLUDE (tipo_evento) FROM best_alert_event WHERE tipo_evento = 'violencia'
