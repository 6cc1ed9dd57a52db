SELECT horas_em_minutos, coalesce(CASE WHEN regexp_full_match(replace(coalesce(horas_em_minutos, ''), ',', '.'), '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*') THEN TRY_CAST(regexp_replace(replace(coalesce(horas_em_minutos, ''), ',', '.'), '\A[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z', '', 'g') AS DOUBLE) END, 0.0) AS valor, round_even(coalesce(CASE WHEN regexp_full_match(replace(coalesce(horas_em_minutos, ''), ',', '.'), '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*') THEN TRY_CAST(regexp_replace(replace(coalesce(horas_em_minutos, ''), ',', '.'), '\A[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z', '', 'g') AS DOUBLE) END, 0.0) * 10, 0) / 10 + 0.0 AS arredondado FROM lancamentos
