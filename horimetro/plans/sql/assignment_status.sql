SELECT profissional, cliente, mes_atual, horas_mes, horas_alocadas, horas_gastas, horas_restantes, pct_usado, CASE WHEN pct_usado > 100 THEN 'Excedido' WHEN pct_usado >= 90 THEN 'Atenção' ELSE 'No prazo' END AS status FROM (SELECT *, CASE WHEN horas_alocadas > 0 THEN horas_gastas / horas_alocadas * 100 ELSE 0.0 END AS pct_usado FROM relatorio_saldo)
