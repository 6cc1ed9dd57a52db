SELECT 'profissional' AS coluna, 'texto' AS tipo, count(DISTINCT profissional)::BIGINT AS valores, NULL::DOUBLE AS minimo, NULL::DOUBLE AS maximo, NULL::BOOLEAN AS constante FROM horas UNION ALL SELECT 'cliente_concatenado', 'texto', count(DISTINCT cliente_concatenado), NULL, NULL, NULL FROM horas UNION ALL SELECT 'area', 'texto', count(DISTINCT area), NULL, NULL, NULL FROM horas UNION ALL SELECT 'mes', 'texto', count(DISTINCT mes), NULL, NULL, NULL FROM horas UNION ALL SELECT 'ano', 'texto', count(DISTINCT ano), NULL, NULL, NULL FROM horas UNION ALL SELECT 'data', 'texto', count(DISTINCT data), NULL, NULL, NULL FROM horas UNION ALL SELECT 'descricao', 'texto', count(DISTINCT descricao), NULL, NULL, NULL FROM horas UNION ALL SELECT 'mes_ano', 'texto', count(DISTINCT mes_ano), NULL, NULL, NULL FROM horas UNION ALL SELECT 'minuto', 'numero', NULL, min(minuto), max(minuto), min(minuto) = max(minuto) FROM horas UNION ALL SELECT 'horas_em_minutos', 'numero', NULL, min(horas_em_minutos), max(horas_em_minutos), min(horas_em_minutos) = max(horas_em_minutos) FROM horas
