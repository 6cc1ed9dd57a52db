SELECT profissional, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas FROM validas WHERE profissional IS NOT NULL GROUP BY profissional
