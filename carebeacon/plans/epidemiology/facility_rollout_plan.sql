-- uses: cohort_people, detected_events, person_identifiers
WITH RECURSIVE attends AS (
    SELECT DISTINCT id_pessoa, codigo_cnes
    FROM cohort_records JOIN cohort_people USING (id_pessoa)
    WHERE NOT visitor AND codigo_cnes IS NOT NULL
      AND id_pessoa IN (SELECT id_pessoa FROM detected_events)
      AND id_pessoa IN (SELECT id_pessoa FROM person_identifiers)
),
waiting AS (SELECT *, list(codigo_cnes) OVER (PARTITION BY id_pessoa) AS attended FROM attends),
picks (pick, codigo_cnes, new_people, covered_people, chosen) AS (
    SELECT 0, 0, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST([] AS INTEGER[])
    UNION ALL
    (SELECT p.pick + 1, w.codigo_cnes, count(*), p.covered_people + count(*),
            list_append(p.chosen, w.codigo_cnes)
     FROM picks p JOIN waiting w ON NOT list_has_any(w.attended, p.chosen)
     WHERE p.pick < 10
     GROUP BY p.pick, p.covered_people, p.chosen, w.codigo_cnes
     ORDER BY count(*) DESC, w.codigo_cnes
     LIMIT 1)
)
SELECT * EXCLUDE (chosen) FROM picks WHERE pick > 0
