SELECT profissional || ' / ' || cliente AS rotulo, 'Gastas' AS status, round_even(horas_gastas * 10, 0) / 10 + 0.0 AS horas FROM painel UNION ALL SELECT profissional || ' / ' || cliente, 'Restantes', round_even(horas_restantes * 10, 0) / 10 + 0.0 FROM painel
