-- uses: reported_counters
WITH calendar AS (
    SELECT endpoint,
           CAST(unnest(generate_series(min(dia), max(dia), INTERVAL 1 DAY)) AS DATE) AS dia
    FROM reported_counters GROUP BY endpoint
),
summed AS (
    SELECT d.endpoint, d.dia,
           CAST(coalesce(sum(c.calls) FILTER (c.dia = d.dia), 0) AS BIGINT) AS calls,
           CAST(coalesce(sum(c.hits) FILTER (c.dia = d.dia), 0) AS BIGINT) AS positives,
           CAST(coalesce(sum(c.calls), 0) AS BIGINT) AS calls_7d,
           CAST(coalesce(sum(c.hits), 0) AS BIGINT) AS positives_7d
    FROM calendar d
    LEFT JOIN reported_counters c ON c.endpoint = d.endpoint AND c.dia BETWEEN d.dia - 6 AND d.dia
    GROUP BY 1, 2
)
SELECT *, ((20000 * positives_7d + calls_7d) // nullif(2 * calls_7d, 0)) / 100 AS positivity_7d_pct
FROM summed
