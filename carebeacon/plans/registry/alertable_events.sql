SELECT *, CASE metodo_identificacao WHEN 'notificacao_sinan' THEN 0
                                    WHEN 'modelo_semantica_explicita' THEN 1 ELSE 2 END AS priority
FROM individuo_evento
WHERE gera_alerta AND metodo_identificacao <> 'n_a'
