-- uses: lookup_responses
SELECT * EXCLUDE (request_ts, endpoint, tipo_evento, individuo_id) FROM lookup_responses
