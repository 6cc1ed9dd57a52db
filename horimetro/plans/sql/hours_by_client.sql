SELECT cliente_concatenado, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas FROM validas WHERE cliente_concatenado IS NOT NULL GROUP BY cliente_concatenado
