SELECT cliente_concatenado, mes_ano, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas, count(*)::BIGINT AS registros, count(DISTINCT profissional)::BIGINT AS profissionais FROM validas GROUP BY cliente_concatenado, mes_ano
