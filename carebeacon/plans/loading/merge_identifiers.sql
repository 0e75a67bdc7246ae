-- uses: stage_results
SELECT DISTINCT ON (tipo_identificador, valor_identificador)
       tipo_identificador, valor_identificador, id_pessoa AS individuo_id, file_seq
FROM stage_results
ANTI JOIN individuo_identificador USING (tipo_identificador, valor_identificador)
ORDER BY file_seq, id_pessoa
