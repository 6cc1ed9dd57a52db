, grafias AS (
  SELECT 'profissional' AS campo, profissional AS grafia FROM lancamentos
  UNION ALL SELECT 'profissional', profissional FROM alocacao_csv
  UNION ALL SELECT 'cliente', cliente_concatenado FROM lancamentos
  UNION ALL SELECT 'cliente', cliente FROM alocacao_csv
),
contadas AS (
  SELECT campo, grafia, count(*)::BIGINT AS registros,
         lower(regexp_replace(nfc_normalize(grafia), '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS chave
  FROM grafias WHERE grafia IS NOT NULL GROUP BY ALL
),
nomes AS (
  SELECT campo, grafia, first_value(grafia) OVER (PARTITION BY campo, chave ORDER BY registros DESC, grafia) AS nome
  FROM contadas WHERE chave <> ''
),
dias AS (
  SELECT DISTINCT n.nome AS profissional, try_strptime(l.data, '%d/%m/%Y')::DATE AS dia
  FROM lancamentos l JOIN nomes n ON n.campo = 'profissional' AND n.grafia = l.profissional
  WHERE regexp_full_match(l.data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(l.data, '%d/%m/%Y') IS NOT NULL
),
seguidos AS (
  SELECT profissional, dia, lag(dia) OVER (PARTITION BY profissional ORDER BY dia) AS anterior FROM dias
),
faltas AS (
  SELECT profissional, dia, unnest(generate_series(anterior + INTERVAL 1 DAY, dia - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS falta
  FROM seguidos WHERE anterior IS NOT NULL
)
SELECT profissional, min(falta) AS inicio, max(falta) AS fim, count(*)::INTEGER AS dias_uteis
FROM faltas WHERE isodow(falta) < 6 GROUP BY profissional, dia
