, planejadas AS (
  SELECT profissional, round_even(sum(mes_atual / 100 * horas_mes) * 10, 0) / 10 + 0.0 AS horas_alocadas
  FROM plano WHERE profissional IS NOT NULL GROUP BY profissional
),
gastas AS (
  SELECT profissional, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas_gastas FROM validas GROUP BY profissional
),
juntas AS (
  SELECT profissional, horas_alocadas, coalesce(horas_gastas, 0.0) AS horas_gastas
  FROM planejadas LEFT JOIN gastas USING (profissional)
)
SELECT *, CASE WHEN pct_usado > 100 THEN 'Excedido' WHEN pct_usado >= 90 THEN 'Atenção' ELSE 'No prazo' END AS status
FROM (SELECT *, CASE WHEN horas_alocadas > 0 THEN horas_gastas / horas_alocadas * 100 ELSE 0.0 END AS pct_usado FROM juntas)
