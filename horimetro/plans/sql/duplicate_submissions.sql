, marcadas AS (
  SELECT *, coalesce(carimbo <= lag(carimbo) OVER (PARTITION BY profissional, cliente_concatenado, area, data, horas_em_minutos, descricao ORDER BY carimbo NULLS FIRST, linha_id) + INTERVAL 10 MINUTE, false) AS repetida
  FROM envios
)
SELECT linha_id, repetida,
       last_value(CASE WHEN NOT repetida THEN linha_id END IGNORE NULLS) OVER (PARTITION BY profissional, cliente_concatenado, area, data, horas_em_minutos, descricao ORDER BY carimbo NULLS FIRST, linha_id) AS original_id,
       CASE WHEN repetida THEN 0.0 ELSE round_even(coalesce(CASE WHEN regexp_full_match(replace(horas_em_minutos, ',', '.'), '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*') THEN TRY_CAST(trim(replace(horas_em_minutos, ',', '.'), E' \t\n\r\f\v') AS DOUBLE) END, 0.0) * 10, 0) / 10 + 0.0 END AS horas
FROM marcadas
