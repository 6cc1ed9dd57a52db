"""Worksheet exports and plan CSV files read from disk."""

import os

import pytest

from horimetro import schema as S
from horimetro.plans import ingest
from horimetro.sources.sheet import read_sheet_export
from horimetro.sources.store import TableStore

from tests import fixtures as FX


def _plan_text(delim):
    head = delim.join(["PROFISSIONAL", "CLIENTE", "MES_ATUAL", "HORAS_MES"])
    lines = [head]
    for (p, c, m, h), _ in FX.PLAN:
        lines.append(delim.join([p, c or "", m, h]))
    return "\n".join(lines) + "\n"


@pytest.mark.parametrize("delim", [",", ";", "\t", "|"])
def test_plan_files_with_each_delimiter(spark, scratch, delim):
    path = os.path.join(scratch, "plano.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(_plan_text(delim))
    store = TableStore.fresh(spark, "test-files")
    plan = ingest.load_allocation_file(store, path)
    got = sorted((r.profissional, r.cliente or "", r.mes_atual, r.horas_mes) for r in plan.collect())
    want = sorted((p, c or "", float(m) if m.isdigit() else 0.0, float(h)) for ((p, c, m, h), _) in FX.PLAN)
    assert got == want


def test_plan_file_with_byte_order_mark_and_doubled_quotes(spark, scratch):
    path = os.path.join(scratch, "plano.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        # Made-up plan line whose note holds a doubled quote and a delimiter.
        f.write('PROFISSIONAL,CLIENTE,MES_ATUAL,HORAS_MES,OBSERVACAO\nAna,Alfa,50,160,"diz ""oi"", depois"\n')
    plan = ingest.load_allocation_file(TableStore.fresh(spark, "test-files"), path).collect()
    assert [(r.profissional, r.mes_atual, r.observacao) for r in plan] == [("Ana", 50.0, 'diz "oi", depois')]


def test_plan_file_with_a_long_line_is_rejected(spark, scratch):
    path = os.path.join(scratch, "plano.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("PROFISSIONAL|CLIENTE|MES_ATUAL|HORAS_MES\nAna|Alfa|50|160|extra\n")
    store = TableStore.fresh(spark, "test-files")
    with pytest.raises(ingest.RejectedUpload):
        ingest.load_allocation_file(store, path)
    assert store.read(S.PLAN_TABLE) is None


@pytest.mark.parametrize("line", ["Ana;Alfa;50;160;", 'Ana;Alfa;50;"1;60";;'])
def test_plan_line_with_extra_delimiters_is_rejected(spark, scratch, line):
    path = os.path.join(scratch, "plano.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(f"PROFISSIONAL;CLIENTE;MES_ATUAL;HORAS_MES\nBia;Beta;25;40\n{line}\n")
    with pytest.raises(ingest.RejectedUpload):
        ingest.load_allocation_file(TableStore.fresh(spark, "test-files"), path)


def test_plan_file_with_short_lines_line_breaks_and_extra_columns(spark, scratch):
    path = os.path.join(scratch, "plano.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up plan: a note over two lines, a short line and two columns that plans don't usually have.
        f.write("PROFISSIONAL,CLIENTE,MES_ATUAL,HORAS_MES,OBSERVACAO,Nivel,Equipe\n")
        f.write('Ana,Alfa,50,160,"um, dois\ntrês",3,Norte\n')
        f.write("Bia,Beta,25%,040\n")
    plan = ingest.load_allocation_file(TableStore.fresh(spark, "test-files"), path)
    assert dict(plan.dtypes)["nivel"] == "int" and dict(plan.dtypes)["equipe"] == "string"
    rows = plan.select("profissional", "mes_atual", "horas_mes", "observacao", "nivel", "equipe").orderBy("profissional")
    assert [tuple(r) for r in rows.collect()] == [
        ("Ana", 50.0, 160.0, "um, dois\ntrês", 3, "Norte"),
        ("Bia", 0.0, 40.0, None, None, None),
    ]


def test_sheet_export_is_a_text_grid(spark, scratch):
    path = os.path.join(scratch, "horas.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up worksheet export: a blank cell, a quoted comma, a padded month, a short line.
        f.write("PROFISSIONAL,CLIENTE_CONCATENADO,AREA,MES,ANO,MINUTO,HORAS_EM_MINUTOS\n")
        f.write('Ana,"Alfa, Projeto",,  3 ,2025,90,"1,5"\n')
        f.write("Bia,Beta,BI,4,2025\n")
    grid = read_sheet_export(spark, path)
    rows = sorted(tuple(r) for r in grid.collect())
    assert grid.columns == ["profissional", "cliente_concatenado", "area", "mes", "ano", "minuto", "horas_em_minutos"]
    assert rows == [
        ("Ana", "Alfa, Projeto", "", "  3 ", "2025", "90", "1,5"),
        ("Bia", "Beta", "BI", "4", "2025", "", ""),
    ]
    cleaned = ingest.clean_hours(grid).collect()
    assert sorted((r.mes_ano, r.horas_em_minutos) for r in cleaned) == [("03/2025", 1.5), ("04/2025", 0.0)]
