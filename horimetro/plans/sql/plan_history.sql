, somas AS (
  SELECT equipe, arquivo_id, profissional, cliente,
         round_even(sum(coalesce(CASE WHEN regexp_full_match(mes_atual, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*') THEN TRY_CAST(trim(mes_atual, E' \t\n\r\f\v') AS DOUBLE) END, 0.0) / 100 * coalesce(CASE WHEN regexp_full_match(horas_mes, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*') THEN TRY_CAST(trim(horas_mes, E' \t\n\r\f\v') AS DOUBLE) END, 0.0)) * 10, 0) / 10 + 0.0 AS horas
  FROM planos_mensais GROUP BY ALL
),
envios_de_planos AS (
  SELECT equipe, arquivo_id, lag(arquivo_id) OVER (PARTITION BY equipe ORDER BY arquivo_id) AS anterior
  FROM (SELECT DISTINCT equipe, arquivo_id FROM planos_mensais)
),
pares AS (
  SELECT equipe, arquivo_id, profissional, cliente FROM somas
  UNION
  SELECT e.equipe, e.arquivo_id, s.profissional, s.cliente
  FROM envios_de_planos e JOIN somas s ON s.equipe = e.equipe AND s.arquivo_id = e.anterior
)
SELECT p.equipe, p.arquivo_id, p.profissional, p.cliente, a.horas AS horas_alocadas, b.horas AS horas_anteriores
FROM pares p
JOIN envios_de_planos e ON e.equipe = p.equipe AND e.arquivo_id = p.arquivo_id
LEFT JOIN somas a ON a.equipe = p.equipe AND a.arquivo_id = p.arquivo_id
  AND a.profissional IS NOT DISTINCT FROM p.profissional AND a.cliente IS NOT DISTINCT FROM p.cliente
LEFT JOIN somas b ON b.equipe = p.equipe AND b.arquivo_id = e.anterior
  AND b.profissional IS NOT DISTINCT FROM p.profissional AND b.cliente IS NOT DISTINCT FROM p.cliente
