SELECT 'horas' AS tabela, 'minuto' AS coluna, min(minuto) AS minimo, max(minuto) AS maximo, min(minuto) = max(minuto) AS constante FROM horas UNION ALL SELECT 'horas', 'horas_em_minutos', min(horas_em_minutos), max(horas_em_minutos), min(horas_em_minutos) = max(horas_em_minutos) FROM horas UNION ALL SELECT 'alocacao', 'mes_anterior', min(mes_anterior), max(mes_anterior), min(mes_anterior) = max(mes_anterior) FROM plano UNION ALL SELECT 'alocacao', 'mes_atual', min(mes_atual), max(mes_atual), min(mes_atual) = max(mes_atual) FROM plano UNION ALL SELECT 'alocacao', 'proximo_mes', min(proximo_mes), max(proximo_mes), min(proximo_mes) = max(proximo_mes) FROM plano UNION ALL SELECT 'alocacao', 'horas_totais', min(horas_totais), max(horas_totais), min(horas_totais) = max(horas_totais) FROM plano UNION ALL SELECT 'alocacao', 'horas_mes', min(horas_mes), max(horas_mes), min(horas_mes) = max(horas_mes) FROM plano
