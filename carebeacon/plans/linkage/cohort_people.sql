-- uses: cohort_records
SELECT id_pessoa, count(*) AS records, min(record_day) AS first_day, max(record_day) AS last_day,
       coalesce(bool_or(codigo_cnes IN (22187, 28665, 9384324)), false) AS visitor
FROM cohort_records
GROUP BY id_pessoa
