, pares AS (
  SELECT profissional, cliente_concatenado, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas
  FROM validas GROUP BY profissional, cliente_concatenado
),
colunas AS (
  SELECT cliente_concatenado, CAST((row_number() OVER (ORDER BY cliente_concatenado) - 1) // 100 + 1 AS INTEGER) AS bloco
  FROM (SELECT DISTINCT cliente_concatenado FROM pares)
),
linhas AS (
  SELECT DISTINCT profissional, bloco FROM pares JOIN colunas USING (cliente_concatenado)
)
SELECT l.profissional, l.bloco,
       list(c.cliente_concatenado ORDER BY c.cliente_concatenado) AS clientes,
       list(coalesce(p.horas, 0.0) ORDER BY c.cliente_concatenado) AS horas
FROM linhas l
JOIN colunas c USING (bloco)
LEFT JOIN pares p ON p.profissional = l.profissional AND p.cliente_concatenado = c.cliente_concatenado
GROUP BY l.profissional, l.bloco
