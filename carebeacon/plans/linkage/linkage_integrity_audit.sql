SELECT 'no_person' AS rule, count(*) AS violations FROM registro_linkage WHERE id_pessoa IS NULL
UNION ALL
SELECT 'unknown_person', count(id_pessoa) FROM registro_linkage ANTI JOIN pessoa USING (id_pessoa)
UNION ALL
SELECT 'no_date', count(*) FROM registro_linkage WHERE dt_registro IS NULL
UNION ALL
SELECT 'bad_age', count(*) FROM registro_linkage
WHERE coalesce(idade_pessoa_registro, -1) NOT BETWEEN 0 AND 120
UNION ALL
SELECT 'orphan_source_row', count(*)
FROM registro_tratado ANTI JOIN registro_linkage USING (id_registro_linkage)
UNION ALL
SELECT 'repeated_source_row', count(*) - count(DISTINCT (id_registro_linkage, fonte))
FROM registro_tratado WHERE id_registro_linkage IS NOT NULL
UNION ALL
SELECT 'bad_notification_number', count(*) FROM registro_tratado
WHERE fonte = 'sinan_viol' AND NOT regexp_full_match(coalesce(nu_not, ''), ' *[0-9]{1,18} *')
UNION ALL
SELECT 'orphan_label', count(*)
FROM registro_rotulo ANTI JOIN registro_linkage USING (id_registro_linkage)
UNION ALL
SELECT 'repeated_label', count(*) - count(DISTINCT (id_registro_linkage, id_rotulo))
FROM registro_rotulo WHERE id_registro_linkage IS NOT NULL
