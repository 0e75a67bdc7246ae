-- uses: valid_lookups
SELECT DISTINCT request_id, request_ts, pair.tipo AS tipo_identificador,
       pair.valor AS valor_identificador
FROM (SELECT request_id, request_ts, unnest(pares) AS pair FROM valid_lookups)
