SELECT r.*, CAST(r.dt_registro AS DATE) AS record_day, p.raca_cor
FROM registro_linkage r
JOIN pessoa p USING (id_pessoa)
WHERE p.sexo = 'F' AND r.idade_pessoa_registro >= 18 AND r.dt_registro >= DATE '2025-01-01'
