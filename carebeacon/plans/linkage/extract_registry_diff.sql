-- uses: extract_with_unflagged, alertable_events
WITH extracted AS (
    SELECT DISTINCT id_pessoa, metodo_identificacao, data_identificacao AS extract_date
    FROM extract_with_unflagged WHERE gera_alerta
),
registered AS (
    SELECT individuo_id AS id_pessoa, metodo_identificacao, max(data_identificacao) AS registry_date
    FROM alertable_events WHERE tipo_evento = 'violencia' GROUP BY ALL
)
SELECT id_pessoa, metodo_identificacao, extract_date, registry_date,
       CASE WHEN registry_date = extract_date THEN 'current'
            WHEN registry_date < extract_date THEN 'behind'
            WHEN registry_date > extract_date THEN 'ahead'
            WHEN extract_date IS NOT NULL THEN 'missing' ELSE 'unsupported' END AS state
FROM extracted FULL JOIN registered USING (id_pessoa, metodo_identificacao)
