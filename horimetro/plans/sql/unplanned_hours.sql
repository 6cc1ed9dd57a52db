SELECT profissional, cliente_concatenado, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas, count(*)::BIGINT AS registros
FROM validas v
WHERE NOT EXISTS (SELECT 1 FROM plano p WHERE p.profissional = v.profissional AND p.cliente = v.cliente_concatenado)
GROUP BY profissional, cliente_concatenado
