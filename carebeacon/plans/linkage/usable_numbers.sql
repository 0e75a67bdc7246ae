WITH numbers AS (
    SELECT id_pessoa, id_registro_linkage, unnest(['cpf', 'cns']) AS tipo_identificador,
           unnest([11, 15]) AS full_length,
           regexp_replace(unnest([nu_doc, nu_cns]), '[^0-9]', '', 'g') AS digits
    FROM registro_linkage JOIN registro_tratado USING (id_registro_linkage)
    WHERE id_pessoa IS NOT NULL
)
SELECT id_pessoa, tipo_identificador, digits AS valor_identificador,
       count(DISTINCT id_registro_linkage) AS holders
FROM numbers
WHERE length(digits) = full_length AND digits <> repeat(digits[1], full_length)
GROUP BY ALL
