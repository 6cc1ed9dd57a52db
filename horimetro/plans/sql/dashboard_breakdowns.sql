SELECT 'profissional' AS dimension, profissional AS key1, NULL::VARCHAR AS key2, count(*)::BIGINT AS registros, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas, NULL::BIGINT AS profissionais FROM validas GROUP BY profissional UNION ALL SELECT 'cliente', cliente_concatenado, NULL, count(*), round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0, NULL FROM validas GROUP BY cliente_concatenado UNION ALL SELECT 'periodo', mes_ano, NULL, count(*), round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0, NULL FROM validas GROUP BY mes_ano UNION ALL SELECT 'area', area, NULL, count(*), round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0, NULL FROM validas GROUP BY area UNION ALL SELECT 'par', profissional, cliente_concatenado, count(*), round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0, NULL FROM validas GROUP BY profissional, cliente_concatenado UNION ALL SELECT 'total', NULL, NULL, count(*), round_even(coalesce(sum(horas_em_minutos), 0.0) * 10, 0) / 10 + 0.0, count(DISTINCT profissional) FROM validas
