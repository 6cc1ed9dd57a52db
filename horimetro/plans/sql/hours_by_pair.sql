SELECT profissional, cliente_concatenado, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas FROM validas GROUP BY profissional, cliente_concatenado
