-- uses: served_requests
SELECT * EXCLUDE (received_at, api_key, identificadores, individuo_id) FROM served_requests
