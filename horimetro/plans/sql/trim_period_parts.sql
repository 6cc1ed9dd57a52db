SELECT mes_bruto, ano_bruto, mes_limpo AS mes, ano_limpo AS ano FROM stripped
