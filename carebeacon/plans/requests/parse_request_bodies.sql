-- DuckDB's JSON reader accepts trailing commas, NaN and Infinity, and of a repeated key it returns
-- the first value, so those cases are handled by hand.
WITH bodies AS (
    SELECT DISTINCT request_id,
           if(json_valid(request_body) AND NOT regexp_matches(
                  regexp_replace(request_body, '"([^"\\]|\\.)*"', '""', 'g'),
                  '(?i),\s*[\]}]|nan|inf'),
              request_body, NULL) AS body
    FROM requisicao WHERE http_method = 'POST'
),
lists AS (
    SELECT *, list_where(json_extract(body, '$.*'),
                         [k = 'identificadores' FOR k IN json_keys(body)])[-1] AS listed
    FROM bodies
),
entries AS (
    SELECT *, [{'tipo': list_where(json_extract(e, '$.*'), [k = 'tipo' FOR k IN json_keys(e)])[-1],
                'valor': list_where(json_extract(e, '$.*'),
                                    [k = 'valor' FOR k IN json_keys(e)])[-1]}
               FOR e IN json_extract(listed, '$[*]')] AS found
    FROM lists
),
judged AS (
    SELECT request_id,
           [{'tipo': f.tipo ->> '$', 'valor': f.valor ->> '$'} FOR f IN found
            IF json_type(f.tipo) = 'VARCHAR' AND json_type(f.valor) = 'VARCHAR'] AS typed,
           CASE WHEN body IS NULL THEN 'bad_json'
                WHEN json_type(listed) IS DISTINCT FROM 'ARRAY' OR len(typed) < len(found)
                  THEN 'bad_shape'
                WHEN len(found) = 0 THEN 'empty' WHEN len(found) > 10 THEN 'too_many' END AS error
    FROM entries
)
SELECT request_id, error,
       if(error IS NULL,
          [{'tipo': i.tipo,
            'valor': regexp_replace(
                i.valor,
                if(i.tipo IN ('cpf', 'cns'), '[^0-9]', '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$'),
                '', 'g')}
           FOR i IN typed], NULL) AS identificadores
FROM judged
