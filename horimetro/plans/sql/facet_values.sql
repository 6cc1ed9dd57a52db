SELECT campo, valor, (row_number() OVER (PARTITION BY campo ORDER BY chave, valor))::INTEGER AS posicao FROM ( SELECT DISTINCT 'profissional' AS campo, profissional AS valor, profissional AS chave FROM validas UNION SELECT DISTINCT 'cliente', cliente_concatenado, cliente_concatenado FROM validas UNION SELECT DISTINCT 'periodo', mes_ano, substr(mes_ano, 4, 4) || substr(mes_ano, 1, 2) FROM validas) f
