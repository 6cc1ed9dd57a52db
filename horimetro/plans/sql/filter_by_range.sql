SELECT carimbo, profissional, cliente_concatenado, area, mes, ano, data, minuto, horas_em_minutos, descricao, mes_ano FROM horas WHERE horas_em_minutos BETWEEN 1.0 AND 4.0
