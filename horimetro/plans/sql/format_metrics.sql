SELECT profissional, format('{:.3f}', horas) || 'h' AS horas_txt, CAST(round_even(pct, 0) AS BIGINT)::VARCHAR || '%' AS pct_txt, format('{:,d}', registros::BIGINT) AS registros_txt FROM (SELECT profissional, horas, registros, CASE WHEN m > 0 THEN horas / m * 100 ELSE 0.0 END AS pct FROM ( SELECT profissional, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas, count(*) AS registros, max(round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0) OVER () AS m FROM validas GROUP BY profissional))
