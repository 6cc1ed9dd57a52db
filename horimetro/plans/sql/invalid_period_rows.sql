SELECT carimbo, profissional, cliente_concatenado, area, mes, ano, data, minuto, horas_em_minutos, descricao, mes_ano FROM horas WHERE NOT regexp_full_match(mes_ano, '[0-9]{2}/[0-9]{4}')
