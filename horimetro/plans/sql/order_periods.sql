SELECT mes_ano, (row_number() OVER (ORDER BY substr(mes_ano, 4, 4) || substr(mes_ano, 1, 2), mes_ano))::INTEGER AS ordem FROM (SELECT DISTINCT mes_ano FROM validas)
