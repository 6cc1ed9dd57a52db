, contratos AS (
  SELECT profissional, cliente, round_even(sum(horas_totais) * 10, 0) / 10 + 0.0 AS horas_totais
  FROM plano WHERE profissional IS NOT NULL AND cliente IS NOT NULL GROUP BY ALL
),
meses AS (
  SELECT profissional, cliente_concatenado AS cliente, mes_ano, right(mes_ano, 4) || left(mes_ano, 2) AS ordem, sum(horas_em_minutos) AS horas
  FROM validas GROUP BY ALL
),
acumuladas AS (
  SELECT *, round_even(sum(horas) OVER (PARTITION BY profissional, cliente ORDER BY ordem) * 10, 0) / 10 AS ate_aqui FROM meses
),
reunidas AS (
  SELECT c.profissional, c.cliente, c.horas_totais,
         round_even(coalesce(sum(a.horas), 0.0) * 10, 0) / 10 + 0.0 AS horas_gastas,
         arg_min(a.mes_ano, a.ordem) FILTER (WHERE c.horas_totais > 0 AND a.ate_aqui > c.horas_totais) AS mes_excedido
  FROM contratos c LEFT JOIN acumuladas a USING (profissional, cliente) GROUP BY ALL
)
SELECT profissional, cliente, horas_totais, horas_gastas,
       round_even((horas_totais - horas_gastas) * 10, 0) / 10 + 0.0 AS horas_restantes, mes_excedido
FROM reunidas
