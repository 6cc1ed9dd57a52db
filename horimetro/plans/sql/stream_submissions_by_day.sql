SELECT CAST(timezone('UTC', carimbo) AS DATE) AS dia, count(*)::BIGINT AS registros, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas FROM horas WHERE carimbo IS NOT NULL GROUP BY 1
