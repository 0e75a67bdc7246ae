-- uses: result_file_effects
WITH ordered AS (
    SELECT *, min(file_seq) FILTER (bad > 0) OVER () AS failing,
           coalesce(file_seq < failing, true) AS loaded
    FROM result_file_effects
)
SELECT file_seq, if(loaded, 'loaded', if(file_seq = failing, 'failed', 'skipped')) AS status,
       if(loaded, with_person, 0) AS rows_copiadas, if(loaded, staged, 0) AS rows_staged,
       if(loaded, new_people, 0) AS individuos_inseridos,
       if(loaded, new_identifiers, 0) AS identificadores_inseridos,
       if(loaded, new_events, 0) AS eventos_inseridos
FROM ordered
