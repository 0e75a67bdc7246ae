-- uses: merge_events
WITH kept AS (
    SELECT DISTINCT ON (1, 2, 3, 4, 5)
           individuo_id, tipo_evento, metodo_identificacao, banco_origem_identificacao,
           id_registro_identificacao, data_identificacao AS kept_date, gera_alerta AS kept_flag
    FROM (FROM individuo_evento UNION ALL BY NAME FROM merge_events)
    ORDER BY id NULLS LAST
),
latest AS (
    SELECT DISTINCT ON (1, 2, 3, 4, 5)
           individuo_id, tipo_evento, metodo_identificacao, banco_origem_identificacao,
           id_registro_identificacao, file_seq, data_identificacao AS latest_date,
           gera_alerta AS latest_flag
    FROM delivered_events
    ORDER BY file_seq DESC, latest_date DESC, latest_flag DESC
)
SELECT * FROM kept NATURAL JOIN latest WHERE kept_date <> latest_date OR kept_flag <> latest_flag
