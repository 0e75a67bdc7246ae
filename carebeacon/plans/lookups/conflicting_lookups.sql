-- uses: lookup_owners
SELECT request_id, tipo_evento, individuos, pares
FROM valid_lookups JOIN lookup_owners USING (request_id)
WHERE len(individuos) > 1
