SELECT s.secao, round_even(coalesce(t.total, 0.0) * 10, 0) / 10 + 0.0 AS total, coalesce(t.grupos, 0)::BIGINT AS grupos FROM (VALUES ('profissional'), ('cliente')) s(secao) LEFT JOIN ( SELECT 'profissional' AS secao, sum(h) AS total, count(*) AS grupos FROM (SELECT round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS h FROM validas GROUP BY profissional) UNION ALL SELECT 'cliente', sum(h), count(*) FROM (SELECT round_even(sum(horas_em_minutos) * 10, 0) / 10 + 0.0 AS h FROM validas GROUP BY cliente_concatenado)) t ON s.secao = t.secao
