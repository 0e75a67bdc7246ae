-- uses: cohort_records
WITH suffered AS (
    SELECT DISTINCT id_pessoa, tipo_violencia AS kind
    FROM registro_rotulo JOIN cohort_records USING (id_registro_linkage)
    WHERE tipo_metodo IN ('Padrão semântico', 'Classificação') AND tipo_violencia IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY kind) AS people FROM suffered)
SELECT a.kind AS kind_a, b.kind AS kind_b, a.people AS people_a, b.people AS people_b,
       count(*) AS people_both,
       count(*) * (SELECT count(DISTINCT id_pessoa) FROM suffered) / (a.people * b.people) AS lift
FROM sized a JOIN sized b ON a.id_pessoa = b.id_pessoa AND a.kind < b.kind
GROUP BY 1, 2, 3, 4
