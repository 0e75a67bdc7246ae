-- uses: merge_identifiers
WITH owners AS (
    SELECT tipo_identificador, valor_identificador, min(individuo_id) AS id_pessoa_existente
    FROM (FROM individuo_identificador UNION ALL BY NAME FROM merge_identifiers)
    GROUP BY ALL
)
SELECT file_seq, tipo_identificador, valor_identificador, id_pessoa AS id_pessoa_novo,
       id_pessoa_existente, count(*) AS n_rows
FROM stage_results JOIN owners USING (tipo_identificador, valor_identificador)
WHERE id_pessoa <> id_pessoa_existente
GROUP BY ALL
