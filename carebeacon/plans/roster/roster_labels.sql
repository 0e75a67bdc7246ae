-- The columns of link_roster_people that do not come from the model.
SELECT coalesce(r.nome, '') AS nome, coalesce(mae, '') AS mae,
       coalesce(nascimento, '') AS nascimento, min(p.id_pessoa) AS label,
       coalesce(label % 5 = 0, false) AS held_out
FROM pessoas_planilha r
LEFT JOIN pessoa p
    ON p.id_pessoa = TRY_CAST(regexp_extract(r.id_pessoa, '^ *([0-9]{1,18}) *$', 1) AS BIGINT)
GROUP BY 1, 2, 3
