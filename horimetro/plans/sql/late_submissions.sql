, datadas AS (
  SELECT profissional, mes_ano, horas_em_minutos,
         date_diff('day',
                   CASE WHEN regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END,
                   CAST(timezone('UTC', carimbo) AS DATE)) AS atraso
  FROM validas
  WHERE carimbo IS NOT NULL
)
SELECT profissional, mes_ano,
       count(*)::BIGINT AS registros,
       count(*) FILTER (WHERE atraso > 7)::BIGINT AS atrasados,
       round_even(coalesce(sum(horas_em_minutos) FILTER (WHERE atraso > 7), 0.0) * 10, 0) / 10 + 0.0 AS horas_atrasadas,
       max(atraso) FILTER (WHERE atraso > 7)::INTEGER AS atraso_maximo
FROM datadas
WHERE atraso IS NOT NULL
GROUP BY profissional, mes_ano
