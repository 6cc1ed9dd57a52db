SELECT updated_at, strftime(CAST(substr(updated_at, 1, 10) AS DATE), '%d/%m/%Y') AS data_txt, 'relatorio_horas_' || strftime(CAST(substr(updated_at, 1, 10) AS DATE), '%Y%m%d') || '.html' AS nome_arquivo FROM atualizacoes
