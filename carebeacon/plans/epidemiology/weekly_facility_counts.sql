-- The columns of forecast_facility_detections that do not come from the model.
-- uses: detected_events
WITH located AS (
    SELECT DISTINCT id_registro_linkage, codigo_cnes, record_day - DATE '2026-08-03' AS ahead
    FROM detected_events JOIN cohort_records USING (id_registro_linkage)
    WHERE codigo_cnes IS NOT NULL
)
SELECT codigo_cnes, DATE '2026-08-03' + CAST(monday AS INTEGER) AS week_start,
       count(*) FILTER (ahead BETWEEN monday AND monday + 6) AS actual,
       count(*) FILTER (ahead BETWEEN -56 AND -1) / 8 AS baseline
FROM located, range(0, 56, 7) mondays (monday)
GROUP BY 1, 2 HAVING min(ahead) < 0
