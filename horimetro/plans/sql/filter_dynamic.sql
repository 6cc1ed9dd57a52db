SELECT carimbo, profissional, cliente_concatenado, area, mes, ano, data, minuto, horas_em_minutos, descricao, mes_ano FROM horas WHERE area IN ('Dados', 'Suporte', 'BI', '') AND ((SELECT min(horas_em_minutos) = max(horas_em_minutos) FROM horas) OR horas_em_minutos BETWEEN 0.5 AND 8.0) AND ((SELECT min(minuto) = max(minuto) FROM horas) OR minuto BETWEEN 30.0 AND 480.0)
