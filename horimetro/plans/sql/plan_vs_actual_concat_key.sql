, gastas_chave AS (SELECT profissional || cliente_concatenado AS chave, sum(horas_em_minutos) AS soma FROM validas GROUP BY 1) SELECT p.profissional, p.cliente, p.mes_atual, p.horas_mes, (p.mes_atual / 100) * p.horas_mes AS horas_alocadas, round_even(coalesce(g.soma, 0.0) * 10, 0) / 10 + 0.0 AS horas_gastas, round_even(((p.mes_atual / 100) * p.horas_mes - (round_even(coalesce(g.soma, 0.0) * 10, 0) / 10 + 0.0)) * 10, 0) / 10 + 0.0 AS horas_restantes FROM plano p LEFT JOIN gastas_chave g ON p.profissional || p.cliente = g.chave
