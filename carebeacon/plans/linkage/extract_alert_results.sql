-- uses: extract_with_unflagged
SELECT * FROM extract_with_unflagged WHERE gera_alerta
UNION ALL
VALUES (15000000, 'violencia', 'modelo_classificacao_provavel', DATE '2026-10-01', 'cpf',
        '00000000001', NULL, NULL, true),
       (15000001, 'violencia', 'modelo_semantica_explicita', DATE '2026-10-01', 'cpf',
        '00000000002', 'e-SUS APS', 654321, true)
