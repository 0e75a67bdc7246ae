-- uses: stage_results
SELECT DISTINCT file_seq, id_pessoa AS individuo_id,
       * EXCLUDE (file_seq, id_pessoa, tipo_identificador, valor_identificador)
FROM stage_results
