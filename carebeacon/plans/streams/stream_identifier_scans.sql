-- uses: served_requests
WITH asked AS (
    SELECT request_id, api_key, outcome = 'unknown' AS nobody, unnest(identificadores) AS pair,
           time_bucket(INTERVAL 5 MINUTES, received_at) AS slot
    FROM served_requests WHERE outcome IN ('related', 'no_event', 'unknown', 'conflict')
),
windowed AS (SELECT *, unnest([slot, slot - INTERVAL 5 MINUTES]) AS window_start FROM asked)
SELECT window_start, api_key, count(DISTINCT request_id) AS lookups,
       count(DISTINCT request_id) FILTER (nobody) AS unknown_lookups,
       count(DISTINCT pair) FILTER (nobody AND pair.valor <> '') AS unknown_pairs
FROM windowed GROUP BY 1, 2
HAVING unknown_pairs >= 5 AND 5 * unknown_lookups >= 4 * lookups
