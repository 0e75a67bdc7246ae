-- uses: roster_rows
SELECT * FROM (
    SELECT 'individuo' AS table_name, id, id AS individuo_id FROM individuo
    UNION ALL
    SELECT 'individuo_identificador', id, individuo_id FROM individuo_identificador
    UNION ALL
    SELECT 'individuo_evento', id, individuo_id FROM individuo_evento
) ANTI JOIN roster_rows USING (individuo_id)
