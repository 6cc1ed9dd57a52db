SELECT cliente_concatenado, horas, (row_number() OVER (ORDER BY horas DESC, cliente_concatenado))::INTEGER AS posicao FROM ( SELECT cliente_concatenado, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas FROM validas GROUP BY 1)
