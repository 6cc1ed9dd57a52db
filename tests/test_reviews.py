"""Reviews of plans, hours and names on small tables made up for the tests, with results worked out by hand."""

import random
import tempfile
from datetime import datetime, timedelta

import pytest

from horimetro.plans import reviews
from horimetro.sources import uploads
from tests import fixtures as FX

SUBMISSIONS = (
    "linha_id long, carimbo timestamp, profissional string, cliente_concatenado string, area string, "
    "data string, horas_em_minutos string, descricao string"
)


def test_column_types(spark):
    lines = [
        (1, 1, "﻿Nome;Taxa;NOTA;vazia\r"),
        (1, 2, 'Ana;1.5;"a;b"\r'),
        (1, 3, "Bia;-2;;"),
        (2, 1, "a,b"),
        (2, 2, "1,2,3"),  # wider than its header: unreadable
        (3, 1, "x|y"),  # no data lines
    ]
    got = uploads.column_types(spark.createDataFrame(lines, "arquivo_id long, linha int, texto string"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, "Nome", "texto", 2, None, None),
        (1, 2, "Taxa", "numero", 2, -2.0, 1.5),
        (1, 3, "NOTA", "texto", 1, None, None),
        (1, 4, "vazia", "numero", 0, None, None),
        (3, 1, "x", "numero", 0, None, None),
        (3, 2, "y", "numero", 0, None, None),
    ]


def test_repeats_form_chains(spark, scratch):
    start = datetime(2025, 3, 1, 9)
    sent = {1: 0, 2: 10, 3: 19, 4: 30, 5: None}  # minutes after the first line
    rows = [
        (i, None if m is None else start + timedelta(minutes=m), "Ana", "Alfa", None, "01/03/2025", "1,5", "")
        for i, m in sent.items()
    ]
    rows.append((6, start, "Ana", "Alfa", "", "01/03/2025", "1,5", ""))  # an empty area isn't a missing one
    spark.createDataFrame(rows, SUBMISSIONS).write.parquet(f"{scratch}/envios.parquet")
    got = reviews.duplicate_submissions(spark, scratch)
    assert sorted(map(tuple, got.collect())) == [
        (1, False, 1, 1.5),
        (2, True, 1, 0.0),
        (3, True, 1, 0.0),
        (4, False, 4, 1.5),
        (5, False, 5, 1.5),
        (6, False, 6, 1.5),
    ]


def test_repeats_go_on_over_full_hours(spark, scratch):
    rng = random.Random(3)
    start = datetime(2025, 3, 1, 9)
    # Made-up lines: two contents, sent at random moments over a day, some without a time.
    rows = [
        (i, None if rng.random() < 0.1 else start + timedelta(minutes=rng.randrange(0, 1440)), "Ana", "Alfa", "BI", "", "1", rng.choice("ab"))
        for i in range(500)
    ]
    spark.createDataFrame(rows, SUBMISSIONS).write.parquet(f"{scratch}/envios.parquet")
    expected, before, original = [], {}, {}
    for i, sent, *_, note in sorted(rows, key=lambda r: (r[1] is not None, r[1] or start, r[0])):
        repeated = sent is not None and note in before and sent - before[note] <= timedelta(minutes=10)
        if not repeated:
            original[note] = i
        expected.append((i, repeated, original[note], 0.0 if repeated else 1.0))
        if sent is not None:
            before[note] = sent
    assert sorted(map(tuple, reviews.duplicate_submissions(spark, scratch).collect())) == sorted(expected)


@pytest.fixture(scope="module")
def folder(spark):
    """The hand-made hours and plan as raw tables, with one entry whose month isn't that of its work day."""
    path = tempfile.mkdtemp(prefix="horimetro-test-run-")
    late = [(None, "Ana", "Alfa", "BI", "3", "2025", "05/04/2025", "60", "0", "")]
    hours = FX.raw_hours(spark).unionByName(spark.createDataFrame(late, FX.RAW_HOURS_SCHEMA))
    hours.write.parquet(f"{path}/lancamentos.parquet")
    FX.raw_plan(spark).write.parquet(f"{path}/alocacao_csv.parquet")
    # Made-up plans of one team: the second upload for March changes, drops and adds an assignment.
    plans = [
        (1, 1, "T", "03/2025", "AnaB", "eta", "10", "20"),
        (1, 2, "T", "03/2025", "Bia", "Gama", "10", "40"),
        (2, 1, "T", "03/2025", "AnaB", "eta", "10", "32"),
        (2, 2, "T", "03/2025", "Caio", "Beta", "50", "8"),
        (2, 3, "T", "03/2025", None, "Beta", "50", "8"),
    ]
    schema = "arquivo_id long, linha int, equipe string, mes_ano string, profissional string, cliente string, mes_atual string, horas_mes string"
    spark.createDataFrame(plans, schema).write.parquet(f"{path}/planos_mensais.parquet")
    return path


def _rows(df, *columns):
    return set(map(tuple, df.select(*columns).collect()))


def test_utilization_by_professional(spark, folder):
    got = reviews.utilization_by_professional(spark, folder)
    assert _rows(got, "profissional", "horas_alocadas", "horas_gastas", "status") == {
        ("Ana", 33.0, 9.2, "No prazo"), ("Bia", 26.0, 11.5, "No prazo"), ("Caio", 8.0, 0.0, "No prazo")
    }


def test_unplanned_hours(spark, folder):
    got = reviews.unplanned_hours(spark, folder)
    assert _rows(got, "profissional", "cliente_concatenado", "horas", "registros") == {
        ("", "Alfa", 0.0, 1), ("AnaB", "eta", 3.0, 1), ("Bia", "Gama", -1.0, 1)
    }


def test_report_plan_table(spark, folder):
    got = reviews.report_plan_table(spark, folder)
    assert _rows(got, "profissional", "cliente", "alocadas", "gastas", "restantes", "status") == {
        ("Ana", "Alfa", "10,0", "9,0", "1,0", "Atenção"),
        ("Ana", "Alfa", "9,0", "9,0", "0,0", "Atenção"),
        ("Ana", "Beta", "4,0", "0,2", "3,8", "No prazo"),
        ("Bia", "Alfa", "10,0", "10,5", "-0,5", "Excedido"),
        ("Bia", "Beta", "0,0", "2,0", "-2,0", "No prazo"),
        ("Ana", "Gama", "10,0", "0,0", "10,0", "No prazo"),
        ("Caio", "Alfa", "8,0", "0,0", "8,0", "No prazo"),
        ("Bia", None, "16,0", "0,0", "16,0", "No prazo"),
    }


def test_monthly_plan_uses_the_latest_upload(spark, folder):
    got = reviews.monthly_plan_vs_actual(spark, folder)
    assert _rows(got, "mes_ano", "profissional", "cliente", "horas_alocadas", "horas_gastas", "horas_restantes", "status") == {
        ("03/2025", "AnaB", "eta", 3.2, 3.0, 0.2, "Atenção"), ("03/2025", "Caio", "Beta", 4.0, 0.0, 4.0, "No prazo")
    }


def test_plan_history(spark, folder):
    got = reviews.plan_history(spark, folder).where("profissional IS NOT NULL")
    assert _rows(got, "arquivo_id", "profissional", "cliente", "horas_alocadas", "horas_anteriores") == {
        (1, "AnaB", "eta", 2.0, None),
        (1, "Bia", "Gama", 4.0, None),
        (2, "AnaB", "eta", 3.2, 2.0),
        (2, "Bia", "Gama", None, 4.0),
        (2, "Caio", "Beta", 4.0, None),
    }


def test_worksheet_audit(spark, folder):
    got = reviews.worksheet_audit(spark, folder)
    assert _rows(got, "data", "horas_perdidas", "periodo_oculto", "periodo_divergente") == {
        ("5", True, False, False), ("6", False, True, False), ("7", False, True, False), ("8", False, True, False),
        ("9", True, False, False), ("05/04/2025", False, False, True),
    }


def test_explore_values(spark, folder):
    got = reviews.explore_values(spark, folder)
    assert _rows(got.where("coluna IN ('area', 'cliente')"), "tabela", "coluna", "valor", "posicao") == {
        ("horas", "area", "", 1), ("horas", "area", "BI", 2), ("horas", "area", "Dados", 3),
        ("alocacao", "cliente", "Alfa", 1), ("alocacao", "cliente", "Beta", 2), ("alocacao", "cliente", "Gama", 3),
    }


def test_names_are_reconciled(spark, scratch):
    # Made-up spellings; the last one starts with a separator that isn't white space.
    names = ["José", "José", "Jose\u0301", " josé ", "Jose", "\x1fJosé", " ", None]
    hours = [(None, n, None, None, None, None, None, None, None, None) for n in names]
    spark.createDataFrame(hours, FX.RAW_HOURS_SCHEMA).write.parquet(f"{scratch}/lancamentos.parquet")
    spark.createDataFrame([], FX.PLAN_SCHEMA).write.parquet(f"{scratch}/alocacao_csv.parquet")
    assert _rows(reviews.reconcile_names(spark, scratch), "campo", "grafia", "nome", "registros") == {
        ("profissional", "José", "José", 2), ("profissional", "Jose\u0301", "José", 1), ("profissional", " josé ", "José", 1),
        ("profissional", "Jose", "Jose", 1), ("profissional", "\x1fJosé", "\x1fJosé", 1),
    }


def test_engagements_go_over_in_a_month(spark, scratch):
    # Made-up hours: Ana passes 10 in February and a correction in March doesn't undo it.
    worked = [("Ana", "Alfa", "1", "6"), ("Ana", "Alfa", "2", "5"), ("Ana", "Alfa", "3", "-4"), ("Bia", "Alfa", "1", "10"), ("Caio", "Beta", "1", "3")]
    hours = [(None, p, c, None, m, "2025", None, None, h, None) for p, c, m, h in worked]
    spark.createDataFrame(hours, FX.RAW_HOURS_SCHEMA).write.parquet(f"{scratch}/lancamentos.parquet")
    totals = [("Ana", "Alfa", "4"), ("Ana", "Alfa", "6"), ("Bia", "Alfa", "10"), ("Caio", "Beta", "n/d"), ("Davi", "Beta", "8"), ("Davi", None, "8")]
    plan = [(p, c, None, None, None, t, None, None) for p, c, t in totals]
    spark.createDataFrame(plan, FX.PLAN_SCHEMA).write.parquet(f"{scratch}/alocacao_csv.parquet")
    assert set(map(tuple, reviews.engagement_overruns(spark, scratch).collect())) == {
        ("Ana", "Alfa", 10.0, 7.0, 3.0, "02/2025"),
        ("Bia", "Alfa", 10.0, 10.0, 0.0, None),
        ("Caio", "Beta", 0.0, 3.0, -3.0, None),
        ("Davi", "Beta", 8.0, 0.0, 8.0, None),
    }


def test_monthly_capacity(spark, folder):
    assert set(map(tuple, reviews.monthly_capacity(spark, folder).collect())) == {
        ("03/2025", "AnaB", 10.0, 90.0, 3.2, 1, 1), ("03/2025", "Caio", 50.0, 50.0, 4.0, 1, 1)
    }


def _sent_hours(spark, scratch, stamps):
    sent = [
        (datetime(2025, 1, 5, 12), "Ana", "01/01/2025", "1"),  # seen by the first refresh, at that very moment
        (datetime(2025, 1, 5, 12, 0, 1), "Ana", "", "2"),  # a second late
        (datetime(2025, 1, 8), "Bia", "", "4"),  # on a day without a refresh
        (None, "Caio", "10/01/2025", "8"),  # typed by hand: counts from that day on
        (None, None, "31/02/2025", "16"),  # no such day: always seen
        (datetime(2025, 2, 1), "Davi", "", "32"),  # after the last refresh
    ]
    hours = [(at, p, "Alfa", None, "1", "2025", day, None, h, None) for at, p, day, h in sent]
    spark.createDataFrame(hours, FX.RAW_HOURS_SCHEMA).write.parquet(f"{scratch}/lancamentos.parquet")
    spark.createDataFrame([(s, 1) for s in stamps], "updated_at string, registros long").write.parquet(f"{scratch}/atualizacoes.parquet")


def test_hours_as_each_refresh_saw_them(spark, scratch):
    first, second, third = "2025-01-05 12:00:00", "2025-01-05 18:00:00", "2025-01-10 00:00:00"
    _sent_hours(spark, scratch, [third, first, second, first])
    assert sorted(map(tuple, reviews.hours_as_of_refresh(spark, scratch).collect())) == [
        (first, "01/2025", 2, 17.0, 2), (second, "01/2025", 3, 19.0, 2), (third, "01/2025", 5, 31.0, 4)
    ]
    # Three hours behind UTC, each refresh happened later and saw more.
    west = reviews.hours_as_of_refresh(spark, scratch, "America/Sao_Paulo")
    assert sorted(map(tuple, west.collect())) == [
        (first, "01/2025", 3, 19.0, 2), (second, "01/2025", 3, 19.0, 2), (third, "01/2025", 5, 31.0, 4)
    ]


def test_no_refresh_saw_nothing(spark, scratch):
    _sent_hours(spark, scratch, [])
    assert reviews.hours_as_of_refresh(spark, scratch).collect() == []


def test_timesheet_gaps(spark, scratch):
    days = {
        "Ana": ["03/03/2025", "04/03/2025", "07/03/2025", "10/03/2025"],  # Wednesday and Thursday; a weekend is no gap
        " ana": ["14/03/2025", "14/03/2025", "30/02/2025"],  # the same person
        "Bia": ["01/03/2025", "15/03/2025", "3/4/2025"],  # Saturday to Saturday
        "Caio": ["03/03/2025"],
        " ": ["03/03/2025", "10/03/2025"],
    }
    hours = [(None, p, None, None, None, None, d, None, None, None) for p, found in days.items() for d in found]
    spark.createDataFrame(hours, FX.RAW_HOURS_SCHEMA).write.parquet(f"{scratch}/lancamentos.parquet")
    spark.createDataFrame([], FX.PLAN_SCHEMA).write.parquet(f"{scratch}/alocacao_csv.parquet")
    got = {(p, str(a), str(b), n) for p, a, b, n in reviews.timesheet_gaps(spark, scratch).collect()}
    assert got == {
        ("Ana", "2025-03-05", "2025-03-06", 2), ("Ana", "2025-03-11", "2025-03-13", 3), ("Bia", "2025-03-03", "2025-03-14", 10)
    }


def test_upload_findings(spark, scratch):
    lines = [
        (1, 1, "﻿PROFISSIONAL;CLIENTE;MES_ATUAL;HORAS_MES;NOTA\r"),
        (1, 2, 'Ana;Alfa;50%;"1,5";x\r'),
        (1, 3, "Bia;Alfa; ; ;n/d"),  # blank cells and notes lose nothing
        (1, 4, "Bia;Alfa; 5 ;1e2"),
        (2, 1, "profissional,cliente,mes_atual"),
        (2, 2, "Ana,Alfa,x"),
        (2, 3, "Ana,Alfa,x,9"),
        (3, 2, "a,b"),  # a file without its header
        (4, 1, "PROFISSIONAL|CLIENTE|MES_ATUAL|HORAS_MES"),
        (4, 2, "Ana|Alfa|10|20"),
    ]
    spark.createDataFrame(lines, "arquivo_id long, linha int, texto string").write.parquet(f"{scratch}/planos_csv.parquet")
    got = reviews.plan_upload_audit(spark, scratch).collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, 2, "numero_perdido", "HORAS_MES", "1,5", False),
        (1, 2, "numero_perdido", "MES_ATUAL", "50%", False),
        (2, 1, "coluna_ausente", "HORAS_MES", None, True),
        (2, 2, "numero_perdido", "MES_ATUAL", "x", True),
        (2, 3, "celulas_demais", None, None, True),
    ]
