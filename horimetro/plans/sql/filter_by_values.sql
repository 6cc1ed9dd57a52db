SELECT carimbo, profissional, cliente_concatenado, area, mes, ano, data, minuto, horas_em_minutos, descricao, mes_ano FROM horas WHERE area IN ('Dados', 'BI', 'Suporte', '')
