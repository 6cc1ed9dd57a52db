SELECT coalesce(arg_min(mes_ano, substr(mes_ano, 4, 4) || substr(mes_ano, 1, 2)) || ' – ' || arg_max(mes_ano, substr(mes_ano, 4, 4) || substr(mes_ano, 1, 2)), '–') AS periodo FROM validas
