-- uses: lookup_responses
SELECT * EXCLUDE (individuo_id) FROM lookup_responses
