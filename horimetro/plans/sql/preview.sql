SELECT *, (row_number() OVER (ORDER BY profissional NULLS FIRST, cliente NULLS FIRST, mes_anterior NULLS FIRST, mes_atual NULLS FIRST, proximo_mes NULLS FIRST, horas_totais NULLS FIRST, horas_mes NULLS FIRST, observacao NULLS FIRST))::INTEGER AS posicao FROM ( SELECT profissional, cliente, mes_anterior, mes_atual, proximo_mes, horas_totais, horas_mes, observacao FROM alocacao_csv ORDER BY ALL NULLS FIRST LIMIT 10)
