SELECT round_even(coalesce(sum(horas_restantes), 0.0) * 10, 0) / 10 + 0.0 AS saldo FROM relatorio_saldo
