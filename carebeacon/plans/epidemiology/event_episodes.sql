-- uses: detected_events
WITH person_days AS (SELECT DISTINCT id_pessoa, data_identificacao FROM detected_events),
starts AS (
    SELECT id_pessoa, data_identificacao AS first_day FROM person_days
    QUALIFY coalesce(data_identificacao - lag(data_identificacao)
                     OVER (PARTITION BY id_pessoa ORDER BY data_identificacao) > 30, true)
),
episodes AS (
    SELECT e.id_pessoa, first_day, max(data_identificacao) AS last_day,
           count(DISTINCT id_registro_linkage) AS records,
           first(metodo_identificacao ORDER BY metodo_identificacao <> 'notificacao_sinan',
                 metodo_identificacao <> 'modelo_semantica_explicita') AS best_method
    FROM detected_events e
    ASOF JOIN starts s ON s.id_pessoa = e.id_pessoa AND e.data_identificacao >= s.first_day
    GROUP BY ALL
)
SELECT id_pessoa, CAST(row_number() OVER timeline AS INTEGER) AS episode, first_day, last_day,
       records, best_method,
       CAST(first_day - lag(last_day) OVER timeline AS INTEGER) AS days_since_previous
FROM episodes
WINDOW timeline AS (PARTITION BY id_pessoa ORDER BY first_day)
