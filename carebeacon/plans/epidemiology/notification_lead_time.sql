-- uses: detected_events
WITH person_days AS (
    SELECT DISTINCT id_pessoa, data_identificacao AS seen,
           metodo_identificacao = 'notificacao_sinan' AS official
    FROM detected_events
)
SELECT n.id_pessoa, n.seen AS notified_on, count(m.seen) AS model_days_before,
       count(*) FILTER (n.seen - m.seen <= 365) AS model_days_last_year,
       min(m.seen) AS first_model_day, max(m.seen) AS last_model_day,
       CAST(n.seen - min(m.seen) AS INTEGER) AS lead_days
FROM person_days n
LEFT JOIN person_days m ON m.id_pessoa = n.id_pessoa AND NOT m.official AND m.seen < n.seen
WHERE n.official
GROUP BY n.id_pessoa, n.seen
