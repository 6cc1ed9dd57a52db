SELECT max(updated_at) AS updated_at, arg_max(registros, updated_at) AS registros FROM atualizacoes HAVING count(*) > 0
