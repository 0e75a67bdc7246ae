-- uses: detected_events
WITH marked AS (
    SELECT id_pessoa, codigo_cnes, strftime(record_day, '%Y-%m') AS mes,
           id_registro_linkage IN (SELECT id_registro_linkage FROM detected_events) AS with_signs,
           id_pessoa IN (SELECT id_pessoa FROM detected_events
                         WHERE metodo_identificacao = 'notificacao_sinan') AS ever_notified
    FROM cohort_records WHERE codigo_cnes IS NOT NULL
),
counted AS (
    SELECT codigo_cnes, mes, count(DISTINCT id_pessoa) AS people,
           count(DISTINCT id_pessoa) FILTER (with_signs) AS detected,
           count(DISTINCT id_pessoa) FILTER (with_signs AND NOT ever_notified) AS never_notified
    FROM marked GROUP BY ALL
)
SELECT *, ((20000 * detected + people) // (2 * people)) / 100 AS detected_pct,
       CAST(rank() OVER (PARTITION BY mes ORDER BY never_notified DESC) AS INTEGER) AS month_rank
FROM counted
