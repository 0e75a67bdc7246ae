-- uses: detected_events
WITH counted AS (
    SELECT CAST(date_trunc('quarter', data_identificacao) AS DATE) AS quarter_start,
           count(DISTINCT id_pessoa) FILTER (metodo_identificacao = 'notificacao_sinan')
               AS notified,
           count(DISTINCT id_pessoa) FILTER (metodo_identificacao <> 'notificacao_sinan')
               AS modelled,
           notified + modelled - count(DISTINCT id_pessoa) AS in_both
    FROM detected_events GROUP BY 1
)
SELECT *, (notified + 1) * (modelled + 1) / (in_both + 1) - 1 AS estimated_total,
       (notified - in_both) * (modelled - in_both) / (in_both + 1) AS estimated_missed
FROM counted
