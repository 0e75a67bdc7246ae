-- uses: cohort_records
SELECT c.id_pessoa, t.*,
       list_position(['esus_aps', 'sinan_viol', 'sinan_iexo', 'sim', 'sih'], t.fonte) AS trust
FROM registro_tratado t JOIN cohort_records c USING (id_registro_linkage)
WHERE trust > 0
