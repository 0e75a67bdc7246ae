-- uses: asked_pairs, violence_alerts
WITH numbers AS (
    SELECT id_pessoa, id_registro_linkage, unnest(['cpf', 'cns']) AS tipo_identificador,
           regexp_replace(unnest([if(fonte = 'esus_aps', nu_doc, NULL), nu_cns]), '[^0-9]', '', 'g')
               AS valor_identificador
    FROM registro_linkage JOIN registro_tratado USING (id_registro_linkage)
    WHERE id_pessoa IS NOT NULL
),
support AS (
    SELECT id, tipo_identificador, valor_identificador, individuo_id AS old_owner, id_pessoa,
           count(DISTINCT id_registro_linkage) AS n
    FROM numbers JOIN individuo_identificador USING (tipo_identificador, valor_identificador)
    WHERE replace(valor_identificador, valor_identificador[1], '') <> ''
    GROUP BY ALL
),
moves AS (
    SELECT id, tipo_identificador, valor_identificador, old_owner,
           first(id_pessoa ORDER BY n DESC, id_pessoa) AS new_owner,
           max(if(id_pessoa = old_owner, n, 0)) AS old_support, max(n) AS new_support
    FROM support GROUP BY ALL HAVING new_support > old_support
),
owners AS (
    SELECT i.tipo_identificador, i.valor_identificador, unnest(['old', 'new']) AS side,
           unnest([individuo_id, coalesce(new_owner, individuo_id)]) AS person
    FROM individuo_identificador i LEFT JOIN moves USING (id)
    WHERE i.valor_identificador <> ''
),
found AS (
    SELECT request_id, side, list(DISTINCT person) AS people
    FROM asked_pairs JOIN owners USING (tipo_identificador, valor_identificador) GROUP BY ALL
),
answers AS (
    SELECT DISTINCT request_id, len(people) > 1, a.* EXCLUDE (individuo_id)
    FROM found LEFT JOIN violence_alerts a ON people = [a.individuo_id]
),
changed AS (SELECT request_id AS changed_id FROM answers GROUP BY ALL HAVING count(*) > 1)
SELECT moves.*, individuo.id IS NULL AS is_new, count(request_id) AS lookups,
       count(changed_id) AS changed_lookups
FROM moves
LEFT JOIN individuo ON individuo.id = new_owner
LEFT JOIN asked_pairs USING (tipo_identificador, valor_identificador)
LEFT JOIN changed ON changed_id = request_id
GROUP BY ALL
