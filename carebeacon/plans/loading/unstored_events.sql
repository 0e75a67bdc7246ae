-- uses: delivered_events
SELECT * FROM delivered_events
ANTI JOIN individuo_evento USING (individuo_id, tipo_evento, metodo_identificacao,
                                  banco_origem_identificacao, id_registro_identificacao)
