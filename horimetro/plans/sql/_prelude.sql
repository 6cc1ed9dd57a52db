-- Shared definitions for the DuckDB reference statements over the raw tables.
-- grade: the worksheet as text, nulls as ''.
-- horas: cleaned entries (hours with decimal comma, minutes plain, periods stripped and built).
-- validas: cleaned entries whose period is two digits, '/', four digits.
-- plano: the staffing plan with its five numeric columns coerced (failures 0, no rounding).
WITH grade AS (
  SELECT carimbo,
         coalesce(profissional, '') AS profissional,
         coalesce(cliente_concatenado, '') AS cliente_concatenado,
         coalesce(area, '') AS area,
         coalesce(mes, '') AS mes_bruto,
         coalesce(ano, '') AS ano_bruto,
         coalesce(data, '') AS data,
         coalesce(minuto, '') AS minuto_bruto,
         coalesce(horas_em_minutos, '') AS horas_bruto,
         coalesce(descricao, '') AS descricao
  FROM lancamentos
),
stripped AS (
  SELECT *,
         regexp_replace(mes_bruto, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS mes_limpo,
         regexp_replace(ano_bruto, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS ano_limpo,
         coalesce(CASE WHEN regexp_full_match(minuto_bruto, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*')
                       THEN TRY_CAST(regexp_replace(minuto_bruto, '\A[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z', '', 'g') AS DOUBLE) END, 0.0) AS minuto_valor,
         coalesce(CASE WHEN regexp_full_match(replace(horas_bruto, ',', '.'), '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*')
                       THEN TRY_CAST(regexp_replace(replace(horas_bruto, ',', '.'), '\A[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z', '', 'g') AS DOUBLE) END, 0.0) AS horas_valor
  FROM grade
),
horas AS (
  SELECT carimbo, profissional, cliente_concatenado, area,
         mes_limpo AS mes, ano_limpo AS ano, data,
         round_even(minuto_valor * 10, 0) / 10 + 0.0 AS minuto,
         round_even(horas_valor * 10, 0) / 10 + 0.0 AS horas_em_minutos,
         descricao,
         (CASE WHEN length(mes_limpo) < 2 THEN lpad(mes_limpo, 2, '0') ELSE mes_limpo END) || '/' || ano_limpo AS mes_ano
  FROM stripped
),
validas AS (
  SELECT * FROM horas WHERE regexp_full_match(mes_ano, '[0-9]{2}/[0-9]{4}')
),
plano AS (
  SELECT profissional, cliente,
         coalesce(CASE WHEN regexp_full_match(mes_anterior, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*')
                       THEN TRY_CAST(regexp_replace(mes_anterior, '\A[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z', '', 'g') AS DOUBLE) END, 0.0) AS mes_anterior,
         coalesce(CASE WHEN regexp_full_match(mes_atual, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*')
                       THEN TRY_CAST(regexp_replace(mes_atual, '\A[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z', '', 'g') AS DOUBLE) END, 0.0) AS mes_atual,
         coalesce(CASE WHEN regexp_full_match(proximo_mes, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*')
                       THEN TRY_CAST(regexp_replace(proximo_mes, '\A[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z', '', 'g') AS DOUBLE) END, 0.0) AS proximo_mes,
         coalesce(CASE WHEN regexp_full_match(horas_totais, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*')
                       THEN TRY_CAST(regexp_replace(horas_totais, '\A[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z', '', 'g') AS DOUBLE) END, 0.0) AS horas_totais,
         coalesce(CASE WHEN regexp_full_match(horas_mes, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*')
                       THEN TRY_CAST(regexp_replace(horas_mes, '\A[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z', '', 'g') AS DOUBLE) END, 0.0) AS horas_mes,
         observacao
  FROM alocacao_csv
),
gastas_par AS (
  SELECT profissional, cliente_concatenado, sum(horas_em_minutos) AS soma
  FROM validas GROUP BY profissional, cliente_concatenado
),
relatorio AS (
  SELECT p.profissional, p.cliente, p.mes_atual, p.horas_mes,
         (p.mes_atual / 100) * p.horas_mes AS horas_alocadas,
         round_even(coalesce(g.soma, 0.0) * 10, 0) / 10 + 0.0 AS horas_gastas
  FROM plano p LEFT JOIN gastas_par g
    ON p.profissional = g.profissional AND p.cliente = g.cliente_concatenado
),
relatorio_saldo AS (
  SELECT *, round_even((horas_alocadas - horas_gastas) * 10, 0) / 10 + 0.0 AS horas_restantes FROM relatorio
),
painel AS (
  SELECT *, greatest(round_even((horas_alocadas - horas_gastas) * 10, 0) / 10 + 0.0, 0.0) AS horas_restantes
  FROM relatorio
  WHERE profissional IN (SELECT profissional FROM validas)
    AND cliente IN (SELECT cliente_concatenado FROM validas)
)
