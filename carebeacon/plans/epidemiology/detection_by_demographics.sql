-- uses: detected_events
WITH marked AS (
    SELECT id_pessoa, CAST(year(record_day) AS VARCHAR) AS by_year,
           CASE WHEN idade_pessoa_registro < 30 THEN '18-29'
                WHEN idade_pessoa_registro < 45 THEN '30-44'
                WHEN idade_pessoa_registro < 60 THEN '45-59' ELSE '60+' END AS by_age,
           coalesce(nullif(lower(trim(raca_cor, ' ')), ''), 'ignorado') AS by_race,
           id_registro_linkage IN (SELECT id_registro_linkage FROM detected_events) AS with_signs,
           id_registro_linkage IN (SELECT id_registro_linkage FROM detected_events
                                   WHERE metodo_identificacao = 'notificacao_sinan') AS official
    FROM cohort_records
)
SELECT coalesce(by_year, 'ALL') AS record_year, coalesce(by_age, 'ALL') AS age_band,
       coalesce(by_race, 'ALL') AS race, count(DISTINCT id_pessoa) AS people,
       count(DISTINCT id_pessoa) FILTER (with_signs) AS detected,
       count(DISTINCT id_pessoa) FILTER (official) AS notified
FROM marked
GROUP BY CUBE (by_year, by_age, by_race)
HAVING people > 0
