SELECT count(*)::BIGINT AS carregadas, count(*) FILTER (WHERE regexp_full_match(mes_ano, '[0-9]{2}/[0-9]{4}'))::BIGINT AS validas, count(*) FILTER (WHERE regexp_full_match(mes_ano, '[0-9]{2}/[0-9]{4}') AND horas_em_minutos > 0)::BIGINT AS filtradas FROM horas
