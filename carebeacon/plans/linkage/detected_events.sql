-- uses: cohort_records
WITH violence AS (SELECT * FROM registro_rotulo WHERE tipo_violencia IS NOT NULL),
evidence (id_registro_linkage, method, source, source_id) AS (
    SELECT id_registro_linkage, 'notificacao_sinan', 'Sinan - Violências',
           TRY_CAST(regexp_extract(nu_not, '^ *([0-9]{1,18}) *$', 1) AS BIGINT)
    FROM registro_tratado WHERE fonte = 'sinan_viol'
    UNION
    SELECT id_registro_linkage, 'modelo_semantica_explicita', 'e-SUS APS', cd_tba_co_seq_atend
    FROM registro_tratado
    WHERE fonte = 'esus_aps' AND id_registro_linkage IN (
        SELECT id_registro_linkage FROM violence WHERE tipo_metodo = 'Padrão semântico')
    UNION
    SELECT id_registro_linkage, 'modelo_classificacao_provavel', NULL, NULL
    FROM violence WHERE tipo_metodo = 'Classificação'
)
SELECT id_registro_linkage, id_pessoa, method AS metodo_identificacao,
       record_day AS data_identificacao, source AS banco_origem_identificacao,
       source_id AS id_registro_identificacao
FROM evidence JOIN cohort_records USING (id_registro_linkage)
