-- uses: cohort_people, detected_events
WITH found AS (
    SELECT id_pessoa, visitor, list(DISTINCT metodo_identificacao) AS methods,
           count(*) OVER () AS cohort
    FROM cohort_people LEFT JOIN detected_events USING (id_pessoa)
    GROUP BY id_pessoa, visitor
)
SELECT list_contains(methods, 'notificacao_sinan') AS notified,
       list_contains(methods, 'modelo_semantica_explicita') AS semantic,
       list_contains(methods, 'modelo_classificacao_provavel') AS classifier,
       count(*) AS people, count(*) FILTER (visitor) AS visitors,
       ((20000 * count(*) + max(cohort)) // (2 * max(cohort))) / 100 AS pct
FROM found GROUP BY 1, 2, 3
