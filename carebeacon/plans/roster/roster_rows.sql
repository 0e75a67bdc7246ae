SELECT DISTINCT nullif(COLUMNS(['row_id', 'nome', 'nome_encontrado', 'id_pessoa']), ''),
       TRY_CAST(regexp_extract(id_pessoa, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS individuo_id
FROM pessoas_planilha
WHERE coalesce(id_pessoa, '') = '' OR individuo_id IS NOT NULL
