SELECT mes, ano, mes_ano FROM horas
