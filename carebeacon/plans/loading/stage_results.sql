-- uses: checked_result_rows
WITH tidied AS (
    SELECT *,
           trim(regexp_replace(banco_origem_identificacao, '[\t-\r\x85\pZ]+', ' ', 'g')) AS source,
           regexp_replace(id_registro_identificacao, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
               AS source_id,
           source IN ('e-SUS APS', 'Sinan - Violências')
               AND lower(source_id) NOT IN ('', 'nan', 'none', 'null') AS traced
    FROM checked_result_rows WHERE reason IS NULL
)
SELECT file_seq, id_pessoa, coalesce(tipo_evento, 'None') AS tipo_evento, metodo_identificacao,
       event_day AS data_identificacao, tipo_identificador,
       regexp_replace(coalesce(valor_identificador, ''), '[^0-9]', '', 'g') AS valor_identificador,
       if(traced, source, NULL) AS banco_origem_identificacao,
       if(traced, source_id, NULL) AS id_registro_identificacao, gera_alerta
FROM tidied
