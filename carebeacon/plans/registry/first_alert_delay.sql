-- uses: alertable_events
WITH firsts AS (
    SELECT DISTINCT ON (individuo_id) metodo_identificacao,
           CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS loaded_on,
           CAST(loaded_on - data_identificacao AS INTEGER) AS waited
    FROM alertable_events WHERE tipo_evento = 'violencia'
    ORDER BY created_at, data_identificacao, metodo_identificacao
)
SELECT strftime(loaded_on, '%Y-%m') AS mes, metodo_identificacao, count(*) AS people,
       median(waited) AS median_days, max(waited) AS max_days,
       ((20000 * count(*) FILTER (waited <= 30) + people) // (2 * people)) / 100
           AS within_30_days_pct
FROM firsts GROUP BY 1, 2
