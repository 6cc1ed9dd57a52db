, atuais AS (
  SELECT mes_ano, profissional, cliente, equipe,
         coalesce(CASE WHEN regexp_full_match(mes_atual, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*') THEN TRY_CAST(trim(mes_atual, E' \t\n\r\f\v') AS DOUBLE) END, 0.0) AS parte,
         coalesce(CASE WHEN regexp_full_match(horas_mes, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*') THEN TRY_CAST(trim(horas_mes, E' \t\n\r\f\v') AS DOUBLE) END, 0.0) AS horas
  FROM planos_mensais
  WHERE profissional IS NOT NULL
    AND (equipe, mes_ano, arquivo_id) IN (SELECT (equipe, mes_ano, max(arquivo_id)) FROM planos_mensais GROUP BY equipe, mes_ano)
),
somadas AS (
  SELECT mes_ano, profissional, round_even(sum(parte) * 10, 0) / 10 + 0.0 AS ocupacao_pct,
         round_even(sum(parte / 100 * horas) * 10, 0) / 10 + 0.0 AS horas_alocadas,
         count(DISTINCT cliente)::BIGINT AS clientes, count(DISTINCT equipe)::BIGINT AS equipes
  FROM atuais GROUP BY ALL
)
SELECT mes_ano, profissional, ocupacao_pct, round_even((100 - ocupacao_pct) * 10, 0) / 10 + 0.0 AS livre_pct,
       horas_alocadas, clientes, equipes
FROM somadas
