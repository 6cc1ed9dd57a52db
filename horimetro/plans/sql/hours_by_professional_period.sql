SELECT profissional, mes_ano, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas, count(*)::BIGINT AS registros FROM validas GROUP BY profissional, mes_ano
