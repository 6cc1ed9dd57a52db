SELECT carimbo, profissional, cliente_concatenado, area, mes_bruto AS mes, ano_bruto AS ano, data, minuto_bruto AS minuto, horas_bruto AS horas_em_minutos, descricao FROM grade
