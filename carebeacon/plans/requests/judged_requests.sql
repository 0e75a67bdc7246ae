-- uses: request_signatures
SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at, http_method, url_path, api_key,
       x_signature,
       CASE WHEN http_method = 'OPTIONS'
              OR regexp_matches(url_path, '^/(health|docs|openapi\.json|redoc)(/|$)') THEN 'Exempt'
            WHEN origin NOT IN ('', 'https://clinica.example', 'https://painel.example')
              THEN 'Origin not allowed'
            WHEN NOT regexp_full_match(coalesce(api_key, ''), 'demo-key-[1-8]') THEN 'Unauthorized'
            WHEN epoch_seconds IS NULL THEN 'Missing/invalid X-Timestamp'
            WHEN abs(epoch_seconds - floor(epoch(s.received_at))) > 300 THEN 'Stale request'
            WHEN coalesce(x_signature, '') = '' THEN 'Missing signature/secret'
            WHEN x_signature <> signature THEN 'Invalid signature' ELSE 'OK' END AS detail,
       CASE detail WHEN 'OK' THEN 200 WHEN 'Exempt' THEN 200 WHEN 'Origin not allowed' THEN 403
                   ELSE 401 END AS status
FROM request_signatures s WHERE secret = 'demo-secret'
