, valores AS (
  SELECT 'horas' AS tabela, 'profissional' AS coluna, profissional AS valor FROM horas
  UNION
  SELECT 'horas' AS tabela, 'cliente_concatenado' AS coluna, cliente_concatenado AS valor FROM horas
  UNION
  SELECT 'horas' AS tabela, 'area' AS coluna, area AS valor FROM horas
  UNION
  SELECT 'horas' AS tabela, 'mes' AS coluna, mes AS valor FROM horas
  UNION
  SELECT 'horas' AS tabela, 'ano' AS coluna, ano AS valor FROM horas
  UNION
  SELECT 'horas' AS tabela, 'data' AS coluna, data AS valor FROM horas
  UNION
  SELECT 'horas' AS tabela, 'descricao' AS coluna, descricao AS valor FROM horas
  UNION
  SELECT 'horas' AS tabela, 'mes_ano' AS coluna, mes_ano AS valor FROM horas
  UNION
  SELECT 'alocacao' AS tabela, 'profissional' AS coluna, profissional AS valor FROM plano
  UNION
  SELECT 'alocacao' AS tabela, 'cliente' AS coluna, cliente AS valor FROM plano
  UNION
  SELECT 'alocacao' AS tabela, 'observacao' AS coluna, observacao AS valor FROM plano
)
SELECT tabela, coluna, valor, row_number() OVER (PARTITION BY tabela, coluna ORDER BY valor)::INTEGER AS posicao
FROM valores WHERE valor IS NOT NULL
