-- uses: audit_roster, violence_alerts
WITH shown AS (
    SELECT CAST(id_pessoa AS BIGINT) AS id_pessoa, count(*) AS roster_rows
    FROM audit_roster WHERE status = 'NO BANCO DE ALERTA' GROUP BY 1
),
explained AS (
    SELECT id_pessoa,
           CASE WHEN id_pessoa NOT IN (SELECT individuo_id FROM individuo_evento
                                       WHERE gera_alerta AND tipo_evento = 'violencia')
                  THEN 'other_event_type'
                WHEN id_pessoa NOT IN (SELECT individuo_id FROM violence_alerts) THEN 'only_n_a'
                WHEN id_pessoa NOT IN (SELECT individuo_id FROM individuo_identificador
                                       WHERE valor_identificador <> '') THEN 'no_identifier'
           END AS reason,
           roster_rows
    FROM shown
)
SELECT * FROM explained WHERE reason IS NOT NULL
