, grupos AS ( SELECT 'profissional' AS secao, profissional AS nome, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS horas FROM validas GROUP BY profissional UNION ALL SELECT 'cliente', cliente_concatenado, round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 FROM validas GROUP BY cliente_concatenado), secoes AS (SELECT secao, max(horas) AS m, sum(horas) AS t FROM grupos GROUP BY secao) SELECT g.secao, g.nome, g.horas, (row_number() OVER (PARTITION BY g.secao ORDER BY g.horas DESC, g.nome))::INTEGER AS posicao, CASE WHEN s.m > 0 THEN CAST(round_even(g.horas * 100 / s.m, 0) AS BIGINT) ELSE 0 END AS pct, translate(format('{:,.1f}', g.horas), ',.', '.,') AS horas_txt FROM grupos g JOIN secoes s ON g.secao = s.secao UNION ALL SELECT secao, NULL, round_even(t * 10, 0) / 10 + 0.0, NULL, NULL, translate(format('{:,.1f}', round_even(t * 10, 0) / 10 + 0.0), ',.', '.,') FROM secoes
