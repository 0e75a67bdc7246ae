-- uses: extract_with_unflagged
WITH old_records AS (SELECT * FROM cohort_records WHERE record_day < DATE '2026-07-01'),
old_rows AS (SELECT * FROM cohort_source_rows SEMI JOIN old_records USING (id_registro_linkage)),
always_filled AS (
    SELECT id_registro_linkage, trust FROM old_rows GROUP BY ALL HAVING count(nu_cns) = count(*)
),
old_identifiers (id_pessoa, tipo_identificador, valor_identificador) AS (
    SELECT id_pessoa, 'cpf', trim(nu_doc, ' ') FROM old_rows WHERE fonte = 'esus_aps'
    UNION
    SELECT id_pessoa, 'cns', trim(nu_cns, ' ') FROM old_rows s
    WHERE NOT EXISTS (FROM always_filled f
                      WHERE f.id_registro_linkage = s.id_registro_linkage AND f.trust < s.trust)
),
old_events AS (
    SELECT DISTINCT ON (id_pessoa, metodo_identificacao) id_pessoa, metodo_identificacao,
           data_identificacao AS old_date, id_registro_identificacao AS old_record_id
    FROM detected_events WHERE data_identificacao < DATE '2026-07-01'
    ORDER BY old_date DESC, old_record_id DESC NULLS LAST
),
old_extract AS (
    SELECT * FROM old_events JOIN old_identifiers USING (id_pessoa)
    WHERE id_pessoa IN (
        SELECT id_pessoa FROM old_records WHERE codigo_cnes IN (22187, 28665, 9384324))
)
SELECT id_pessoa, metodo_identificacao, tipo_identificador, valor_identificador,
       if(old_date IS NULL, 'added', 'replaced') AS change, old_date, old_record_id,
       data_identificacao AS new_date, id_registro_identificacao AS new_record_id
FROM extract_with_unflagged
LEFT JOIN old_extract
    USING (id_pessoa, metodo_identificacao, tipo_identificador, valor_identificador)
WHERE gera_alerta
  AND (new_date IS DISTINCT FROM old_date OR new_record_id IS DISTINCT FROM old_record_id)
