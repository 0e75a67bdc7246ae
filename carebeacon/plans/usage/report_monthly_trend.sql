-- uses: reported_counters
SELECT strftime(dia, '%Y-%m') AS mes, CAST(sum(calls) AS BIGINT) AS total_consultas,
       CAST(sum(hits) AS BIGINT) AS positivas,
       ((20000 * sum(hits) + sum(calls)) // nullif(2 * sum(calls), 0)) / 100
           AS taxa_positividade_pct
FROM reported_counters GROUP BY mes
