SELECT rotulo, total, (row_number() OVER (ORDER BY total DESC, rotulo))::INTEGER AS posicao FROM ( SELECT profissional || ' / ' || cliente AS rotulo, round_even(sum(horas_gastas + horas_restantes) * 10, 0) / 10 + 0.0 AS total FROM painel GROUP BY 1)
