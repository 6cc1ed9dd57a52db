, resumo AS ( SELECT coalesce(arg_min(mes_ano, substr(mes_ano, 4, 4) || substr(mes_ano, 1, 2)) || ' – ' || arg_max(mes_ano, substr(mes_ano, 4, 4) || substr(mes_ano, 1, 2)), '–') AS periodo, count(*)::BIGINT AS registros, round_even(coalesce(sum(horas_em_minutos), 0.0) * 10, 0) / 10 + 0.0 AS horas, count(DISTINCT profissional)::BIGINT AS profissionais FROM validas), saldo AS (SELECT round_even(coalesce(sum(horas_restantes), 0.0) * 10, 0) / 10 + 0.0 AS saldo FROM relatorio_saldo) SELECT periodo, registros, horas, profissionais, saldo, translate(format('{:,.1f}', horas), ',.', '.,') || 'h' AS horas_txt, translate(format('{:,.1f}', saldo), ',.', '.,') || 'h' AS saldo_txt, format('{:,d}', registros) AS registros_txt, '31/01/2026' AS data_txt FROM resumo, saldo
