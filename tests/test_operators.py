import pytest
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.operators import aggregates as A
from horimetro.operators import allocation as AL
from horimetro.operators import ranking as R
from horimetro.operators import reshape as RS
from horimetro.operators import selection as SEL
from horimetro.operators.cleaning import clean_hours, valid_periods
from horimetro.plans import dashboard as D
from horimetro.plans import report as RP
from horimetro.plans.explore import explore

from tests import fixtures as FX


@pytest.fixture()
def valid(spark):
    return valid_periods(clean_hours(FX.raw_hours(spark)))


@pytest.fixture()
def plan(spark):
    return AL.coerce_allocation_columns(FX.raw_plan(spark))


def _as_dict(df, key, value="horas"):
    return {r[key]: r[value] for r in df.collect()}


def test_kpis_and_empty_selection(valid):
    assert tuple(A.kpis(valid).first()) == (9, 23.7, 4)
    empty = SEL.slice_dashboard(valid, professionals=[])
    assert tuple(A.kpis(empty).first()) == (0, 0.0, 0)
    assert A.period_span(empty).first().periodo == "–"
    assert A.breakdowns(empty).where("dimension != 'total'").count() == 0
    assert tuple(A.breakdowns(empty).where("dimension = 'total'").select("registros", "horas", "profissionais").first()) == (0, 0.0, 0)


def test_breakdowns_by_key(valid):
    assert _as_dict(A.hours_by(valid, S.PROFISSIONAL), S.PROFISSIONAL) == {"Bia": 11.5, "Ana": 9.2, "AnaB": 3.0, "": 0.0}
    assert _as_dict(A.hours_by(valid, S.CLIENTE_CONCATENADO), S.CLIENTE_CONCATENADO) == {
        "Alfa": 19.5, "eta": 3.0, "Beta": 2.2, "Gama": -1.0,
    }
    assert _as_dict(A.hours_by(valid, S.AREA), S.AREA) == {"BI": 14.7, "Dados": 9.0, "": 0.0}
    periods = A.hours_by_period(valid).orderBy("ordem").collect()
    assert [(r.mes_ano, r.horas) for r in periods] == [
        ("12/2024", 7.5), ("00/2025", 2.0), ("01/2025", 1.5), ("02/2025", 10.7), ("03/2025", 2.0), ("13/2025", 0.0),
    ]
    assert A.period_span(valid).first().periodo == "12/2024 – 13/2025"


def test_breakdowns_sum_to_the_total(valid):
    long = A.breakdowns(valid)
    total = long.where("dimension = 'total'").first()
    assert total.profissionais == 4
    for dim in ("profissional", "cliente", "periodo", "area", "par"):
        part = long.where(F.col("dimension") == dim).agg(F.sum("horas"), F.sum("registros")).first()
        assert round(part[0], 1) == total.horas and part[1] == total.registros


def test_section_totals_and_report_sections(valid):
    totals = {r.secao: (r.total, r.grupos) for r in A.section_totals(valid).collect()}
    assert totals == {"profissional": (23.7, 4), "cliente": (23.7, 4)}
    sections = RP.report_sections(valid)
    prof = {r.nome: (r.horas, r.posicao, r.pct, r.horas_txt) for r in sections.where("secao = 'profissional'").collect()}
    assert prof == {
        "Bia": (11.5, 1, 100, "11,5"), "Ana": (9.2, 2, 80, "9,2"), "AnaB": (3.0, 3, 26, "3,0"), "": (0.0, 4, 0, "0,0"),
        None: (23.7, None, None, "23,7"),
    }
    client = {r.nome: r.pct for r in sections.where("secao = 'cliente'").collect()}
    assert client == {"Alfa": 100, "eta": 15, "Beta": 11, "Gama": -5, None: None}
    assert RP.report_sections(SEL.slice_report(valid, periods=[])).count() == 0


def test_matrix_round_trip_keeps_positive_cells(valid):
    pairs = A.hours_by(valid, S.PROFISSIONAL, S.CLIENTE_CONCATENADO)
    cells = {(r.profissional, r.cliente_concatenado): r.horas for r in RS.unpivot_positive(pairs).collect()}
    assert cells == {("Ana", "Alfa"): 9.0, ("Ana", "Beta"): 0.2, ("AnaB", "eta"): 3.0, ("Bia", "Alfa"): 10.5, ("Bia", "Beta"): 2.0}
    wide = RS.pivot_matrix(pairs)
    melted = wide.unpivot(S.PROFISSIONAL, [c for c in wide.columns if c != S.PROFISSIONAL], "cliente", "horas")
    positive = {(r.profissional, r.cliente): r.horas for r in melted.where("horas > 0").collect()}
    assert positive == cells
    assert wide.where("profissional = 'Ana'").first()["Gama"] == 0.0


def _by_line(df):
    return sorted(
        (r.profissional or "", r.cliente or "", r.horas_alocadas, r.horas_gastas, r.horas_restantes) for r in df.collect()
    )


def test_report_comparison_keeps_every_plan_line(plan, valid):
    report = RP.assignment_status(plan, valid).collect()
    assert len(report) == len(FX.PLAN)
    got = sorted((r.profissional or "", r.cliente or "", r.mes_atual, r.horas_alocadas, r.horas_gastas, r.horas_restantes, r.status) for r in report)
    want = sorted(
        (p, c or "", float(m) if m.isdigit() else 0.0, e[0], e[1], e[2], e[3]) for ((p, c, m, _), e) in FX.PLAN
    )
    assert got == want
    assert AL.total_remaining(RP.plan_vs_actual_report(plan, valid)).first().saldo == 36.3


def test_dashboard_comparison_hides_lines_without_hours_and_floors(plan, valid):
    dash = D.plan_vs_actual_dashboard(plan, valid)
    got = sorted((r.profissional, r.cliente, r.horas_restantes) for r in dash.collect())
    want = sorted((p, c, e[4]) for ((p, c, _, _), e) in FX.PLAN if e[4] is not None)
    assert got == want
    signed = {(r.profissional, r.cliente, r.horas_alocadas): r.horas_restantes for r in RP.plan_vs_actual_report(plan, valid).collect()}
    for r in dash.collect():
        assert r.horas_restantes == max(signed[(r.profissional, r.cliente, r.horas_alocadas)], 0.0)


def test_glued_key_reproduces_the_collision(plan, valid):
    concat = RP.plan_vs_actual_report(plan, valid, key=AL.CONCAT_KEY)
    beta = concat.where("profissional = 'Ana' AND cliente = 'Beta'").first()
    assert (beta.horas_gastas, beta.horas_restantes) == (3.2, 0.8)
    assert AL.total_remaining(concat).first().saldo == 33.3


def test_report_never_filters_the_plan(plan, valid):
    rows = SEL.slice_report(valid, professionals=["Ana"])
    spent = {(r.profissional, r.cliente): r.horas_gastas for r in RP.plan_vs_actual_report(plan, rows).collect()}
    assert spent[("Bia", "Alfa")] == 0.0 and spent[("Ana", "Alfa")] == 9.0


def test_slice_allocation_uses_two_independent_name_lists(plan, valid):
    kept = {(r.profissional, r.cliente) for r in SEL.slice_allocation(plan, valid).collect()}
    assert ("Ana", "Gama") in kept and ("Caio", "Alfa") not in kept and ("Bia", None) not in kept
    assert SEL.slice_allocation(plan, valid, professionals=[]).count() == 0
    assert {r.profissional for r in SEL.slice_allocation(plan, valid, professionals=["Bia"]).collect()} == {"Bia"}


def test_stacked_rows_and_their_order(plan, valid):
    stacked = RS.unpivot_spent_remaining(D.plan_vs_actual_dashboard(plan, valid))
    assert stacked.count() == 2 * 6
    order = {r.rotulo: (r.total, r.posicao) for r in R.order_by_stack_total(stacked).collect()}
    assert order["Ana / Alfa"] == (19.0, 1)
    assert order["Ana / Gama"] == (10.0, 3) and order["Bia / Alfa"] == (10.5, 2)


def test_filters_and_explorer(spark, valid):
    cleaned = clean_hours(FX.raw_hours(spark))
    assert SEL.filter_by_values(cleaned, S.AREA, []).count() == 0
    assert SEL.filter_by_values(cleaned, S.AREA, ["BI"]).count() == 6
    assert SEL.filter_by_range(cleaned, S.HORAS, 1.0, 2.0).count() == 5
    assert SEL.filter_dynamic(cleaned, {}).count() == 12
    with_constant = cleaned.withColumn("fixo", F.lit(1.0))
    kept = SEL.filter_dynamic(with_constant, {"fixo": (5.0, 6.0), S.AREA: ["Dados"]})
    assert kept.count() == 5
    found = explore(cleaned, {S.AREA: ["Dados"], S.HORAS: (1.0, 10.0)})
    assert tuple(found.counts.first()) == (12, 5)
    profile = {r.coluna: r for r in found.profile.collect()}
    assert profile["profissional"].valores == 5 and profile["profissional"].tipo == "texto"
    assert (profile["minuto"].minimo, profile["minuto"].maximo, profile["minuto"].constante) == (-60.0, 450.0, False)


def test_facets_are_sorted_per_field(valid):
    facets = A.facet_values(valid)
    periods = [r.valor for r in facets.where("campo = 'periodo'").orderBy("posicao").collect()]
    assert periods == ["12/2024", "00/2025", "01/2025", "02/2025", "03/2025", "13/2025"]
    profs = [r.valor for r in facets.where("campo = 'profissional'").orderBy("posicao").collect()]
    assert profs == ["", "Ana", "AnaB", "Bia"]


def test_positions_match_a_global_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 37).cast("double").alias("h"), F.format_string("k%05d", "id").alias("k")
    )
    ranked = R.with_positions(df, [F.col("h").desc(), F.col("k").asc()]).toPandas()
    expected = ranked.sort_values(["h", "k"], ascending=[False, True]).reset_index(drop=True)
    assert list(expected["posicao"]) == list(range(1, 5001))
    grouped = R.with_positions(df.withColumn("g", F.substring("k", -1, 1)), ["k"], partition_by=["g"]).toPandas()
    for _, part in grouped.groupby("g"):
        assert sorted(part["posicao"]) == list(range(1, len(part) + 1))
        assert list(part.sort_values("k")["posicao"]) == list(range(1, len(part) + 1))


def test_results_do_not_depend_on_partitioning(valid):
    a = sorted(A.hours_by(valid, S.PROFISSIONAL).collect())
    b = sorted(A.hours_by(valid.repartition(5, S.CLIENTE_CONCATENADO), S.PROFISSIONAL).collect())
    assert a == b


def test_entries_are_rounded_before_they_are_summed(spark):
    # Four made-up entries of a quarter hour each.
    rows = [(None, "Ana", "Alfa", "BI", "1", "2025", "", "15", "0,25", "")] * 4
    raw = spark.createDataFrame(rows, FX.RAW_HOURS_SCHEMA)
    assert A.kpis(valid_periods(clean_hours(raw))).first().horas == 0.8


def test_row_counts_include_hidden_periods(spark):
    cleaned = clean_hours(FX.raw_hours(spark))
    from horimetro.functions import is_valid_period

    counts = A.row_counts(cleaned, is_valid_period(S.MES_ANO), F.col(S.HORAS) > 0).first()
    assert tuple(counts) == (12, 9, 6)


def test_explorer_filters_drop_nulls_but_constant_columns_keep_them(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 5.0), (None, 5.0)], "x double, k double")
    assert SEL.filter_dynamic(df, {"x": (0.0, 10.0)}).count() == 2
    assert SEL.filter_dynamic(df, {"k": (0.0, 1.0)}).count() == 3
    found = explore(df, {"x": (0.0, 1.0), "k": (0.0, 1.0)})
    assert tuple(found.counts.first()) == (3, 1) and found.filtered.count() == 1
    none = explore(df.withColumn("t", F.lit("a")).where("x > 5"), {"x": (0.0, 1.0)})
    assert tuple(none.counts.first()) == (0, 0)
    assert sorted(map(tuple, none.profile.collect())) == [
        ("k", "numero", None, None, None, None), ("t", "texto", 0, None, None, None), ("x", "numero", None, None, None, None)
    ]


def test_late_submissions_count_delays_in_utc_days(spark):
    import datetime

    utc = datetime.timezone.utc
    # Made-up entries: on time, exactly 7 days late, 8 days late, a malformed day, no timestamp.
    rows = [
        (datetime.datetime(2025, 3, 3, 23, 30, tzinfo=utc), "Ana", "Alfa", "BI", "3", "2025", "03/03/2025", "60", "1", ""),
        (datetime.datetime(2025, 3, 10, 1, 0, tzinfo=utc), "Ana", "Alfa", "BI", "3", "2025", "03/03/2025", "60", "2", ""),
        (datetime.datetime(2025, 3, 11, 0, 0, tzinfo=utc), "Ana", "Alfa", "BI", "3", "2025", "03/03/2025", "60", "1,5", ""),
        (datetime.datetime(2025, 4, 30, 0, 0, tzinfo=utc), "Ana", "Alfa", "BI", "3", "2025", "3/3/2025", "60", "4", ""),
        (None, "Ana", "Alfa", "BI", "3", "2025", "01/03/2025", "60", "4", ""),
    ]
    raw = spark.createDataFrame(rows, FX.RAW_HOURS_SCHEMA)
    out = A.late_submissions(valid_periods(clean_hours(raw))).collect()
    assert [tuple(r) for r in out] == [("Ana", "03/2025", 3, 1, 1.5, 8)]


def test_matrix_keeps_clients_that_differ_only_in_case(spark):
    # Made-up pairs whose client names differ only in case and in a trailing space.
    pairs = spark.createDataFrame(
        [("Ana", "Alfa", 1.0), ("Ana", "ALFA", 2.0), ("Bia", "Alfa ", 3.0)],
        "profissional string, cliente_concatenado string, horas double",
    )
    wide = RS.pivot_matrix(pairs)
    assert wide.columns == ["profissional", "ALFA", "Alfa", "Alfa "]
    assert sorted(tuple(r) for r in wide.collect()) == [("Ana", 2.0, 1.0, 0.0), ("Bia", 0.0, 0.0, 3.0)]


def test_matrix_refuses_more_clients_than_allowed(spark):
    pairs = spark.createDataFrame(
        [("Ana", f"C{i}", 1.0) for i in range(5)], "profissional string, cliente_concatenado string, horas double"
    )
    with pytest.raises(ValueError):
        RS.pivot_matrix(pairs, max_columns=4)
    assert len(RS.pivot_matrix(pairs).columns) == 6


def test_matrix_blocks_equal_the_pairs_for_many_clients(spark):
    rows = [("Ana", f"c{i}", float(i % 7 - 3)) for i in range(10_001)] + [("Bia", "c5", 2.5), ("", "", 1.0), (None, "c5", 9.0), ("Bia", None, 9.0)]
    pairs = spark.createDataFrame(rows, "profissional string, cliente_concatenado string, horas double")
    blocks = RS.hours_matrix(pairs).collect()
    names = sorted({c for _, c, _ in rows if c is not None})
    want = {(p, c): h for p, c, h in rows if p is not None and c is not None}
    for r in blocks:
        assert r.clientes == names[(r.bloco - 1) * 100 : r.bloco * 100]
        assert r.horas == [want.get((r.profissional, c), 0.0) for c in r.clientes]
    assert {(r.profissional, r.bloco) for r in blocks} == {(p, names.index(c) // 100 + 1) for p, c in want}
    assert RS.hours_matrix(pairs.where("false")).isEmpty()
