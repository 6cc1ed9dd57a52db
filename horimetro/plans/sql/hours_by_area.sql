SELECT area, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas FROM validas WHERE area IS NOT NULL GROUP BY area
