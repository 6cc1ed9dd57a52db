SELECT profissional, cliente, mes_atual, horas_mes, (mes_atual / 100) * horas_mes AS horas_alocadas FROM plano
