SELECT profissional, cliente, mes_anterior, mes_atual, proximo_mes, horas_totais, horas_mes, observacao FROM plano
