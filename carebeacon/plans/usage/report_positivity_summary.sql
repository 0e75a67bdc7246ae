-- uses: reported_counters
SELECT CAST(sum(calls) AS BIGINT) AS total_consultas, CAST(sum(hits) AS BIGINT) AS total_positivas,
       ((20000 * sum(hits) + sum(calls)) // nullif(2 * sum(calls), 0)) / 100
           AS taxa_positividade_pct,
       min(dia) AS primeiro_dia, max(dia) AS ultimo_dia, count(DISTINCT dia) AS dias_com_atividade
FROM reported_counters
