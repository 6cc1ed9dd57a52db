SELECT profissional || ' / ' || cliente AS rotulo, profissional, cliente, mes_atual, horas_mes, horas_alocadas, horas_gastas, horas_restantes FROM painel
