-- uses: merge_individuals, merge_identifiers, merge_events
WITH all_identifiers AS (FROM individuo_identificador UNION ALL BY NAME FROM merge_identifiers),
all_events AS (FROM individuo_evento UNION ALL BY NAME FROM merge_events)
SELECT p.id AS individuo_id, p.file_seq IS NOT NULL AS is_new,
       (SELECT count(*) FROM all_identifiers i WHERE i.individuo_id = p.id) AS identifiers,
       (SELECT count(*) FROM all_events e WHERE e.individuo_id = p.id) AS events,
       (SELECT count(*) FROM all_events e
        WHERE e.individuo_id = p.id AND e.banco_origem_identificacao IS NULL
          AND e.id_registro_identificacao IS NULL) AS events_without_provenance
FROM (FROM individuo UNION ALL BY NAME FROM merge_individuals) p
