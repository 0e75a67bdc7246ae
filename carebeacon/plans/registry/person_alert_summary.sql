WITH per_method AS (
    SELECT individuo_id, metodo_identificacao AS method, gera_alerta, count(*) AS n,
           list_position(['n_a', 'modelo_semantica_explicita', 'modelo_classificacao_provavel',
                          'notificacao_sinan'], metodo_identificacao) AS place
    FROM individuo_evento GROUP BY ALL
)
SELECT individuo_id, CAST(sum(n) AS BIGINT) AS n_events, bool_or(gera_alerta) AS esta_no_alerta,
       list(method ORDER BY place NULLS LAST, method) FILTER (gera_alerta) AS metodo_com_alerta,
       list(method ORDER BY place NULLS LAST, method) FILTER (NOT gera_alerta)
           AS metodo_avaliado_sem_alerta
FROM per_method GROUP BY individuo_id
