-- uses: identity_clusters, violence_alerts
WITH members AS (
    SELECT c.cluster_id, p.created_at, a.* EXCLUDE (individuo_id),
           (SELECT count(*) FROM individuo_identificador WHERE individuo_id = c.id_pessoa) AS owned,
           (SELECT count(*) FROM individuo_evento WHERE individuo_id = c.id_pessoa) AS n_events
    FROM identity_clusters c
    LEFT JOIN individuo p ON p.id = c.id_pessoa
    LEFT JOIN violence_alerts a ON a.individuo_id = c.id_pessoa
),
totals AS (
    SELECT cluster_id, count(*) AS people, count(created_at) AS registered,
           min(created_at) AT TIME ZONE 'UTC' AS created_at,
           CAST(sum(owned) AS BIGINT) AS identifiers, CAST(sum(n_events) AS BIGINT) AS events,
           count(metodo_identificacao) AS alerted_members
    FROM members GROUP BY cluster_id
),
strongest AS (
    SELECT DISTINCT ON (cluster_id) cluster_id, metodo_identificacao, data_identificacao
    FROM alertable_events JOIN identity_clusters ON id_pessoa = individuo_id
    WHERE tipo_evento = 'violencia'
    ORDER BY priority, data_identificacao DESC, id_registro_identificacao DESC NULLS LAST,
             banco_origem_identificacao NULLS LAST, metodo_identificacao
)
SELECT * FROM totals LEFT JOIN strongest USING (cluster_id)
