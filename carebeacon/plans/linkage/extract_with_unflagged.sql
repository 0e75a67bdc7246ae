-- uses: cohort_people, detected_events, person_identifiers
WITH latest AS (
    SELECT DISTINCT ON (id_pessoa, metodo_identificacao) * FROM detected_events
    ORDER BY data_identificacao DESC, id_registro_identificacao DESC NULLS LAST
)
SELECT id_pessoa, 'violencia' AS tipo_evento, metodo_identificacao, data_identificacao,
       tipo_identificador, valor_identificador, banco_origem_identificacao,
       id_registro_identificacao, visitor AS gera_alerta
FROM latest JOIN person_identifiers USING (id_pessoa) JOIN cohort_people USING (id_pessoa)
