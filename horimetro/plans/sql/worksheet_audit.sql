, linhas AS (
  SELECT carimbo, profissional, cliente_concatenado, data, mes, ano, horas_em_minutos,
         regexp_replace(coalesce(mes, ''), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS m,
         regexp_replace(coalesce(ano, ''), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS a,
         CASE WHEN regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(data, '%d/%m/%Y') IS NOT NULL
              THEN data[4:] END AS mes_trabalho,
         NOT regexp_full_match(coalesce(horas_em_minutos, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
           AND NOT regexp_full_match(replace(horas_em_minutos, ',', '.'), '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*') AS horas_perdidas
  FROM lancamentos
),
rotuladas AS (
  SELECT *, (CASE WHEN length(m) < 2 THEN lpad(m, 2, '0') ELSE m END) || '/' || a AS mes_ano FROM linhas
),
conferidas AS (
  SELECT carimbo, profissional, cliente_concatenado, data, mes, ano, horas_em_minutos, mes_ano, mes_trabalho, horas_perdidas,
         NOT regexp_full_match(mes_ano, '[0-9]{2}/[0-9]{4}') AS periodo_oculto,
         coalesce(mes_trabalho <> mes_ano, false) AS periodo_divergente
  FROM rotuladas
)
SELECT * FROM conferidas WHERE horas_perdidas OR periodo_oculto OR periodo_divergente
