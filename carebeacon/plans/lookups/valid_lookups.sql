SELECT * EXCLUDE (identificadores),
       [{'tipo': i.tipo,
         'valor': regexp_replace(
             i.valor, if(i.tipo IN ('cpf', 'cns'), '[^0-9]', '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$'),
             '', 'g')}
        FOR i IN identificadores] AS pares
FROM consulta
WHERE tipo_evento = 'violencia' AND len(identificadores) BETWEEN 1 AND 10
  AND len([i FOR i IN identificadores IF i.tipo IS NULL OR i.valor IS NULL]) = 0
