-- uses: alertable_events
SELECT DISTINCT ON (individuo_id, tipo_evento)
       individuo_id, tipo_evento, metodo_identificacao, data_identificacao,
       banco_origem_identificacao, id_registro_identificacao
FROM alertable_events
ORDER BY priority, data_identificacao DESC, id_registro_identificacao DESC NULLS LAST,
         banco_origem_identificacao NULLS LAST, metodo_identificacao
