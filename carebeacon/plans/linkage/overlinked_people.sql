-- uses: usable_numbers
WITH sizes AS (SELECT id_pessoa, count(*) AS records FROM registro_linkage GROUP BY ALL)
SELECT id_pessoa, records, count(*) FILTER (tipo_identificador = 'cpf') AS cpfs,
       count(*) FILTER (tipo_identificador = 'cns') AS cards,
       first(valor_identificador ORDER BY holders DESC, valor_identificador)
           FILTER (tipo_identificador = 'cpf') AS main_cpf
FROM usable_numbers JOIN sizes USING (id_pessoa)
GROUP BY id_pessoa, records
HAVING cpfs >= 2 OR cards >= 4
