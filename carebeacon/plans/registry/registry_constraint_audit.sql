SELECT 'individuo' AS table_name, unnest(['not_null', 'primary_key']) AS rule,
       unnest([count(*) FILTER (id IS NULL OR created_at IS NULL),
               count(*) - count(DISTINCT [id])]) AS violations
FROM individuo
UNION ALL
SELECT 'individuo_identificador',
       unnest(['not_null', 'primary_key', 'foreign_key', 'unique_identifier']),
       unnest([count(*) FILTER (id IS NULL OR individuo_id IS NULL OR created_at IS NULL
                                OR tipo_identificador IS NULL OR valor_identificador IS NULL),
               count(*) - count(DISTINCT [id]),
               count(*) FILTER (individuo_id NOT IN (SELECT id FROM individuo)),
               count(*) - count(DISTINCT (tipo_identificador, valor_identificador))])
FROM individuo_identificador
UNION ALL
SELECT 'individuo_evento',
       unnest(['not_null', 'primary_key', 'foreign_key', 'method_domain', 'source_domain',
               'provenance_pair']),
       unnest([count(*) FILTER (id IS NULL OR individuo_id IS NULL OR created_at IS NULL
                                OR tipo_evento IS NULL OR data_identificacao IS NULL
                                OR metodo_identificacao IS NULL OR gera_alerta IS NULL),
               count(*) - count(DISTINCT [id]),
               count(*) FILTER (individuo_id NOT IN (SELECT id FROM individuo)),
               count(*) FILTER (metodo_identificacao NOT IN (
                   'n_a', 'modelo_semantica_explicita', 'modelo_classificacao_provavel',
                   'notificacao_sinan')),
               count(*) FILTER (
                   banco_origem_identificacao NOT IN ('e-SUS APS', 'Sinan - Violências')),
               count(*) FILTER (
                   (banco_origem_identificacao IS NULL) <> (id_registro_identificacao IS NULL))])
FROM individuo_evento
UNION ALL
SELECT 'individuo_evento', 'unique_provenance',
       count(*) - count(DISTINCT (individuo_id, tipo_evento, metodo_identificacao,
                                  banco_origem_identificacao, id_registro_identificacao))
FROM individuo_evento WHERE banco_origem_identificacao || id_registro_identificacao IS NOT NULL
UNION ALL
SELECT 'metricas_diarias_endpoint', unnest(['not_null', 'primary_key']),
       unnest([count(*) FILTER (endpoint || tipo_evento || metodo_identificacao IS NULL
                                OR dia IS NULL OR updated_at IS NULL
                                OR total_chamadas IS NULL OR respostas_positivas IS NULL),
               count(*) - count(DISTINCT (endpoint, tipo_evento, metodo_identificacao, dia))])
FROM metricas_diarias_endpoint
