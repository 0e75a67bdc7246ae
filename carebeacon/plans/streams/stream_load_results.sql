-- uses: quarantine_result_rows, unstored_events
WITH sound AS (SELECT * FROM stage_results ANTI JOIN quarantine_result_rows USING (file_seq)),
new_people AS (
    SELECT min(file_seq) AS file_seq FROM sound
    WHERE id_pessoa NOT IN (SELECT id FROM individuo) GROUP BY id_pessoa
),
new_identifiers AS (
    SELECT min(file_seq) AS file_seq
    FROM sound ANTI JOIN individuo_identificador USING (tipo_identificador, valor_identificador)
    GROUP BY tipo_identificador, valor_identificador
),
new_events AS (
    SELECT file_seq FROM unstored_events ANTI JOIN quarantine_result_rows USING (file_seq)
    QUALIFY id_registro_identificacao IS NULL OR 1 = row_number() OVER (
        PARTITION BY individuo_id, tipo_evento, metodo_identificacao, banco_origem_identificacao,
                     id_registro_identificacao
        ORDER BY file_seq)
)
SELECT file_seq,
       if(file_seq IN (SELECT file_seq FROM quarantine_result_rows), 'rejected', 'loaded')
           AS status,
       (SELECT count(*) FROM quarantine_result_rows WHERE file_seq = f.file_seq) AS bad_rows,
       (SELECT count(*) FROM new_people WHERE file_seq = f.file_seq) AS individuos_inseridos,
       (SELECT count(*) FROM new_identifiers WHERE file_seq = f.file_seq)
           AS identificadores_inseridos,
       (SELECT count(*) FROM new_events WHERE file_seq = f.file_seq) AS eventos_inseridos
FROM (SELECT DISTINCT file_seq FROM resultado) f
