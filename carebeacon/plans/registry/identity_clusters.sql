-- uses: stage_results
WITH RECURSIVE claims (kind, digits, person) AS (
    SELECT tipo_identificador, valor_identificador, individuo_id FROM individuo_identificador
    UNION
    SELECT tipo_identificador, valor_identificador, id_pessoa FROM stage_results
),
shared AS (
    SELECT person, min(person) OVER (PARTITION BY kind, digits) AS other FROM claims
    WHERE digits <> repeat(digits[1], length(digits))
    QUALIFY person <> other
),
links AS (SELECT person, other FROM shared UNION SELECT other, person FROM shared),
reaches (id_pessoa, origin) AS (
    SELECT person, person FROM links GROUP BY person HAVING person < min(other)
    UNION
    SELECT other, origin FROM reaches JOIN links ON person = id_pessoa WHERE other > origin
)
SELECT id_pessoa, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reaches GROUP BY id_pessoa
