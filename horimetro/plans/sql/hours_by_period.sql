SELECT mes_ano, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas, (row_number() OVER (ORDER BY substr(mes_ano, 4, 4) || substr(mes_ano, 1, 2), mes_ano))::INTEGER AS ordem FROM validas GROUP BY mes_ano
