-- uses: asked_pairs
WITH marked AS (
    SELECT request_id, strftime(request_ts AT TIME ZONE 'UTC', '%Y-%m') AS mes,
           tipo_identificador AS tipo, valor_identificador AS valor,
           valor_identificador <> '' AND EXISTS (
               FROM individuo_identificador i
               WHERE i.tipo_identificador = p.tipo_identificador
                 AND i.valor_identificador = p.valor_identificador) AS hit
    FROM asked_pairs p
),
single_type AS (
    SELECT request_id FROM marked WHERE hit GROUP BY ALL HAVING count(DISTINCT tipo) = 1
)
SELECT mes, tipo, count(*) AS pairs, count(*) FILTER (valor = '') AS empty_pairs,
       count(*) FILTER (hit) AS matched_pairs,
       count(*) FILTER (hit AND valor = repeat(valor[1], length(valor))) AS placeholder_matches,
       count(DISTINCT request_id) FILTER (hit AND request_id IN (FROM single_type))
           AS decisive_lookups
FROM marked GROUP BY mes, tipo
