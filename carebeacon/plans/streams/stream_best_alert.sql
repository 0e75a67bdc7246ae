-- uses: best_alert_event
SELECT * FROM best_alert_event JOIN (
    SELECT individuo_id, tipo_evento, count(*) AS alertable_events,
           min(created_at) AT TIME ZONE 'UTC' AS first_loaded_at
    FROM alertable_events GROUP BY 1, 2
) USING (individuo_id, tipo_evento)
