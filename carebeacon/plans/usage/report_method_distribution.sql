-- uses: reported_counters
WITH methods AS (
    SELECT metodo_identificacao, CAST(sum(calls) AS BIGINT) AS chamadas,
           CAST(sum(hits) AS BIGINT) AS positivas, sum(sum(calls)) OVER () AS all_calls,
           sum(sum(hits)) OVER () AS all_hits
    FROM reported_counters GROUP BY 1
)
SELECT metodo_identificacao, chamadas, positivas,
       ((20000 * chamadas + all_calls) // nullif(2 * all_calls, 0)) / 100 AS pct_do_total,
       ((20000 * positivas + all_hits) // nullif(2 * all_hits, 0)) / 100 AS pct_das_positivas
FROM methods
