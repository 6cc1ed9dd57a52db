SELECT cliente_concatenado, horas, translate(format('{:,.1f}', horas), ',.', '.,') AS horas_txt FROM ( SELECT cliente_concatenado, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas FROM validas GROUP BY 1)
