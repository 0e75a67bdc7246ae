-- uses: valid_lookups
SELECT request_id, request_ts AT TIME ZONE 'UTC' AS request_ts, endpoint, tipo_evento,
       CASE WHEN tipo_evento <> 'violencia' THEN 'unknown_event_type'
            WHEN coalesce(len(identificadores), 0) = 0 THEN 'empty'
            WHEN len(identificadores) > 10 THEN 'too_many' ELSE 'incomplete' END AS error
FROM consulta ANTI JOIN valid_lookups USING (request_id)
