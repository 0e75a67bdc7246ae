-- uses: usable_numbers
WITH likeliest AS (
    SELECT DISTINCT ON (tipo_identificador, valor_identificador) * FROM usable_numbers
    ORDER BY holders DESC, id_pessoa
)
SELECT DISTINCT tipo_identificador, valor_identificador, individuo_id,
       coalesce(own.holders, 0) AS owner_records, likeliest.id_pessoa AS likely_owner,
       likeliest.holders AS likely_owner_records
FROM individuo_identificador
JOIN likeliest USING (tipo_identificador, valor_identificador)
LEFT JOIN (SELECT *, id_pessoa AS individuo_id FROM usable_numbers) own
    USING (tipo_identificador, valor_identificador, individuo_id)
WHERE likely_owner_records > owner_records
