-- uses: stage_results
SELECT id_pessoa AS id, min(file_seq) AS file_seq, TIMESTAMP '2026-10-01' AS created_at
FROM stage_results
WHERE id_pessoa NOT IN (SELECT id FROM individuo)
GROUP BY id_pessoa
