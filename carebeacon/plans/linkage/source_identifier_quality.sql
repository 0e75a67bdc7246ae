WITH examined AS (
    SELECT fonte, 'cns' AS tipo_identificador, 15 AS full_length, nu_cns AS raw
    FROM registro_tratado
    UNION ALL
    SELECT fonte, 'cpf', 11, nu_doc FROM registro_tratado WHERE fonte = 'esus_aps'
),
graded AS (
    SELECT *, regexp_replace(raw, '[^0-9]', '', 'g') AS digits,
           count(*) OVER (PARTITION BY fonte, tipo_identificador) AS total,
           CASE WHEN raw IS NULL THEN 'missing' WHEN digits = '' THEN 'no_digits'
                WHEN digits = repeat(digits[1], length(digits)) THEN 'placeholder'
                WHEN length(digits) <> full_length THEN 'wrong_length'
                WHEN length(raw) > full_length THEN 'formatted' ELSE 'clean' END AS quality
    FROM examined
)
SELECT fonte, tipo_identificador, quality, count(*) AS n_rows,
       count(DISTINCT nullif(digits, '')) AS distinct_values,
       ((20000 * count(*) + max(total)) // (2 * max(total))) / 100 AS pct
FROM graded GROUP BY 1, 2, 3
