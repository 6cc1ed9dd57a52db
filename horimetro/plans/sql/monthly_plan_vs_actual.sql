, atuais AS (
  SELECT * FROM planos_mensais
  WHERE profissional IS NOT NULL AND cliente IS NOT NULL
    AND (equipe, mes_ano, arquivo_id) IN (SELECT (equipe, mes_ano, max(arquivo_id)) FROM planos_mensais GROUP BY equipe, mes_ano)
),
planejadas AS (
  SELECT mes_ano, profissional, cliente,
         round_even(sum(coalesce(CASE WHEN regexp_full_match(mes_atual, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*') THEN TRY_CAST(trim(mes_atual, E' \t\n\r\f\v') AS DOUBLE) END, 0.0) / 100 * coalesce(CASE WHEN regexp_full_match(horas_mes, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*') THEN TRY_CAST(trim(horas_mes, E' \t\n\r\f\v') AS DOUBLE) END, 0.0)) * 10, 0) / 10 + 0.0 AS horas_alocadas
  FROM atuais GROUP BY ALL
),
gastas AS (
  SELECT mes_ano, profissional, cliente_concatenado AS cliente, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas_gastas
  FROM validas GROUP BY ALL
),
juntas AS (
  SELECT mes_ano, profissional, cliente, horas_alocadas, coalesce(horas_gastas, 0.0) AS horas_gastas
  FROM planejadas LEFT JOIN gastas USING (mes_ano, profissional, cliente)
)
SELECT *, CASE WHEN pct_usado > 100 THEN 'Excedido' WHEN pct_usado >= 90 THEN 'Atenção' ELSE 'No prazo' END AS status
FROM (SELECT *, round_even((horas_alocadas - horas_gastas) * 10, 0) / 10 + 0.0 AS horas_restantes, CASE WHEN horas_alocadas > 0 THEN horas_gastas / horas_alocadas * 100 ELSE 0.0 END AS pct_usado FROM juntas)
