-- uses: migrate_legacy_metrics, stream_daily_metrics
SELECT endpoint, tipo_evento, metodo_identificacao, dia,
       coalesce(o.total_chamadas, 0) + coalesce(n.total_chamadas, 0) AS total_chamadas,
       coalesce(o.respostas_positivas, 0) + coalesce(n.respostas_positivas, 0)
           AS respostas_positivas,
       if(n.total_chamadas > 0, TIMESTAMP '2026-10-01', o.updated_at) AS updated_at
FROM migrate_legacy_metrics o
FULL JOIN stream_daily_metrics n USING (endpoint, tipo_evento, metodo_identificacao, dia)
