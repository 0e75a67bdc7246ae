-- uses: result_file_effects
WITH ordered AS (
    SELECT *, min(file_seq) FILTER (bad > 0 OR clashing > 0) OVER () AS failing,
           coalesce(file_seq < failing, true) AS loaded
    FROM result_file_effects
)
SELECT file_seq, if(loaded, 'loaded', if(file_seq = failing, 'failed', 'skipped')) AS status,
       if(file_seq = failing, if(bad > 0, 'bad_row', 'conflict'), NULL) AS reason,
       if(reason = 'conflict', clashing, 0) AS conflict_rows,
       if(loaded, new_people, 0) AS individuos_inseridos,
       if(loaded, new_identifiers, 0) AS identificadores_inseridos,
       if(loaded, new_events, 0) AS eventos_inseridos
FROM ordered
