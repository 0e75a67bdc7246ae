-- uses: unstored_events
SELECT * FROM unstored_events
QUALIFY id_registro_identificacao IS NULL OR 1 = row_number() OVER (
    PARTITION BY individuo_id, tipo_evento, metodo_identificacao, banco_origem_identificacao,
                 id_registro_identificacao
    ORDER BY file_seq, data_identificacao DESC, gera_alerta DESC)
