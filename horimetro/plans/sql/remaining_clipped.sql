SELECT profissional, cliente, horas_alocadas, horas_gastas, horas_restantes FROM painel
