-- uses: person_identifiers
SELECT id_pessoa, trim(nu_cns, ' ') AS valor_identificador,
       count(DISTINCT id_registro_linkage) AS records,
       id_pessoa NOT IN (SELECT id_pessoa FROM person_identifiers) AS unreachable
FROM cohort_source_rows s
WHERE trim(nu_cns, ' ') <> '' AND NOT EXISTS (
    FROM person_identifiers i
    WHERE i.id_pessoa = s.id_pessoa AND i.tipo_identificador = 'cns'
      AND i.valor_identificador = trim(s.nu_cns, ' '))
GROUP BY 1, 2
