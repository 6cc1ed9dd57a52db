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
)
SELECT campo, grafia, first_value(grafia) OVER (PARTITION BY campo, chave ORDER BY registros DESC, grafia) AS nome, registros
FROM contadas WHERE chave <> ''
