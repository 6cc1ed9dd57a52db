SELECT count(*)::BIGINT AS registros, round_even(coalesce(sum(horas_em_minutos), 0.0) * 10, 0) / 10 + 0.0 AS horas, count(DISTINCT profissional)::BIGINT AS profissionais FROM validas
