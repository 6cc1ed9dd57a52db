, enviadas AS (
  SELECT mes_ano, profissional, horas_em_minutos,
         coalesce(carimbo, CASE WHEN regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(data, '%d/%m/%Y') AT TIME ZONE 'UTC' END) AS enviada
  FROM validas
)
SELECT r.updated_at, e.mes_ano, count(*)::BIGINT AS registros,
       round_even(sum(e.horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas, count(DISTINCT e.profissional)::BIGINT AS profissionais
FROM (SELECT DISTINCT updated_at FROM atualizacoes) r
JOIN enviadas e ON e.enviada IS NULL OR e.enviada <= r.updated_at::TIMESTAMP AT TIME ZONE 'UTC'
GROUP BY ALL
