-- uses: extract_alert_results, asked_pairs
WITH extracted AS (
    SELECT * REPLACE (regexp_replace(valor_identificador, '[^0-9]', '', 'g') AS valor_identificador,
                      CAST(id_registro_identificacao AS VARCHAR) AS id_registro_identificacao),
           id_pessoa AS individuo_id
    FROM extract_alert_results
),
all_identifiers AS (
    SELECT tipo_identificador, valor_identificador, individuo_id FROM individuo_identificador
    UNION ALL
    SELECT tipo_identificador, valor_identificador, min(individuo_id) FROM extracted
    ANTI JOIN individuo_identificador USING (tipo_identificador, valor_identificador)
    GROUP BY ALL
),
all_events AS (
    FROM individuo_evento
    UNION ALL BY NAME
    FROM extracted
    ANTI JOIN individuo_evento USING (individuo_id, tipo_evento, metodo_identificacao,
                                      banco_origem_identificacao, id_registro_identificacao)
),
best AS (
    SELECT DISTINCT ON (individuo_id) individuo_id, metodo_identificacao FROM all_events
    WHERE gera_alerta AND metodo_identificacao <> 'n_a' AND tipo_evento = 'violencia'
    ORDER BY metodo_identificacao <> 'notificacao_sinan',
             metodo_identificacao <> 'modelo_semantica_explicita', data_identificacao DESC,
             id_registro_identificacao DESC NULLS LAST, banco_origem_identificacao NULLS LAST,
             metodo_identificacao
),
resolved AS (
    SELECT request_id, min(individuo_id) AS individuo_id
    FROM asked_pairs JOIN all_identifiers i USING (tipo_identificador, valor_identificador)
    WHERE valor_identificador <> ''
    GROUP BY request_id HAVING count(DISTINCT i.individuo_id) = 1
),
counted AS (
    SELECT strftime(request_ts AT TIME ZONE 'UTC', '%Y-%m') AS mes,
           coalesce(b.metodo_identificacao, 'n_a') AS metodo_identificacao, count(*) AS chamadas,
           count(b.metodo_identificacao) AS positivas
    FROM valid_lookups LEFT JOIN resolved USING (request_id) LEFT JOIN best b USING (individuo_id)
    GROUP BY 1, 2
)
SELECT *, ((20000 * chamadas + sum(chamadas) OVER m) // (2 * sum(chamadas) OVER m)) / 100
              AS pct_do_mes
FROM counted
WINDOW m AS (PARTITION BY mes)
