-- uses: cohort_source_rows
WITH always_filled AS (
    SELECT id_registro_linkage, trust FROM cohort_source_rows
    GROUP BY ALL HAVING count(nu_cns) = count(*)
)
SELECT id_pessoa, 'cpf' AS tipo_identificador, trim(nu_doc, ' ') AS valor_identificador
FROM cohort_source_rows WHERE fonte = 'esus_aps' AND trim(nu_doc, ' ') <> ''
UNION
SELECT id_pessoa, 'cns', trim(nu_cns, ' ')
FROM cohort_source_rows s
WHERE trim(nu_cns, ' ') <> '' AND NOT EXISTS (
    FROM always_filled f WHERE f.id_registro_linkage = s.id_registro_linkage AND f.trust < s.trust)
