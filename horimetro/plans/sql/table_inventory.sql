SELECT 'horas' AS tabela, count(*)::BIGINT AS linhas, 11 AS colunas FROM lancamentos UNION ALL SELECT 'alocacao', count(*), 8 FROM alocacao_csv UNION ALL SELECT 'metadata', 1, 1
