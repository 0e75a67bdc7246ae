WITH loadable AS (
    SELECT *, left(regexp_replace(data_identificacao, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                   10) AS date_text
    FROM resultado WHERE id_pessoa IS NOT NULL AND tipo_identificador IN ('cpf', 'cns')
)
SELECT * EXCLUDE (date_text),
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d|\d{8}') AND date_text[:4] <> '0000'
            THEN CAST(try_strptime(replace(date_text, '-', ''), '%Y%m%d') AS DATE) END AS event_day,
       CASE WHEN data_identificacao IS NULL THEN 'null_date'
            WHEN event_day IS NULL THEN 'bad_date'
            WHEN coalesce(metodo_identificacao, '') NOT IN (
                'n_a', 'modelo_semantica_explicita', 'modelo_classificacao_provavel',
                'notificacao_sinan') THEN 'bad_method'
            WHEN gera_alerta IS NULL THEN 'null_flag' END AS reason
FROM loadable
