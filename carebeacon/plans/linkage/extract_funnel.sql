-- uses: cohort_people, detected_events, person_identifiers
WITH reached AS (
    SELECT r.id_pessoa,
           CASE WHEN p.id_pessoa IS NULL THEN 1
                WHEN (r.dt_registro >= DATE '2025-01-01') IS NOT TRUE THEN 2
                WHEN (r.idade_pessoa_registro >= 18) IS NOT TRUE THEN 3
                WHEN p.sexo IS DISTINCT FROM 'F' THEN 4
                WHEN r.id_pessoa NOT IN (SELECT id_pessoa FROM detected_events) THEN 5
                WHEN r.id_pessoa NOT IN (SELECT id_pessoa FROM person_identifiers) THEN 6
                WHEN r.id_pessoa NOT IN (SELECT id_pessoa FROM cohort_people WHERE visitor) THEN 7
                ELSE 8 END AS last_step
    FROM registro_linkage r LEFT JOIN pessoa p ON p.id_pessoa = r.id_pessoa
)
SELECT step, rule, count(last_step) AS records, count(DISTINCT id_pessoa) AS people
FROM (VALUES (1, 'all'), (2, 'known_person'), (3, 'since'), (4, 'adult'), (5, 'female'),
             (6, 'with_event'), (7, 'with_identifier'), (8, 'visitor')) steps (step, rule)
LEFT JOIN reached ON last_step >= step
GROUP BY ALL
