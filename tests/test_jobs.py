"""Jobs over raw tables, against results worked out by hand."""

import pytest

from horimetro.plans import jobs

from tests import fixtures as FX


@pytest.fixture()
def raw(spark, scratch):
    FX.raw_hours(spark).write.parquet(f"{scratch}/lancamentos.parquet")
    FX.raw_plan(spark).write.parquet(f"{scratch}/alocacao_csv.parquet")
    return scratch


def test_bars_are_shares_of_the_largest_professional(spark, raw):
    rows = {r.profissional: (r.horas, r.pct, r.pct_txt) for r in jobs.share_of_max(spark, raw).collect()}
    assert rows == {
        "Ana": (9.2, pytest.approx(80), "80%"),
        "Bia": (11.5, 100.0, "100%"),
        "AnaB": (3.0, pytest.approx(300 / 11.5), "26%"),
        "": (0.0, 0.0, "0%"),
    }


def test_comparison_lists_plan_lines_with_known_names(spark, raw):
    columns = ("rotulo", "horas_alocadas", "horas_gastas", "horas_restantes")
    rows = sorted(tuple(r) for r in jobs.comparison_table(spark, raw).select(*columns).collect())
    assert rows == [
        ("Ana / Alfa", 9.0, 9.0, 0.0),
        ("Ana / Alfa", 10.0, 9.0, 1.0),
        ("Ana / Beta", 4.0, 0.2, 3.8),
        ("Ana / Gama", 10.0, 0.0, 10.0),
        ("Bia / Alfa", 10.0, 10.5, 0.0),
        ("Bia / Beta", 0.0, 2.0, 0.0),
    ]


def test_preview_shows_the_ten_smallest_lines(spark, scratch):
    # Made-up plan lines: nulls come first, then capitals, small letters and accents; repeats count.
    lines = [("b", "x"), ("a", "y"), ("a", None), (None, "z"), ("B", "x"), ("é", "x"), ("a", "y"), ("", "x"), ("c", "x"), ("d", "x"), ("e", "x"), ("f", "x")]
    plan = spark.createDataFrame([(p, c, None, "10", None, None, "160", None) for p, c in lines], FX.PLAN_SCHEMA)
    plan.write.parquet(f"{scratch}/alocacao_csv.parquet")
    rows = sorted((r.posicao, r.profissional, r.cliente) for r in jobs.preview(spark, scratch).collect())
    expected = [(None, "z"), ("", "x"), ("B", "x"), ("a", None), ("a", "y"), ("a", "y"), ("b", "x"), ("c", "x"), ("d", "x"), ("e", "x")]
    assert rows == [(i + 1, *line) for i, line in enumerate(expected)]


def test_stamps_are_printed_without_a_time_zone_shift(spark, scratch):
    stamps = [("2026-01-31 23:59:59",), ("2026-02-01 00:00:00",), ("2026-02-01 00:00:00",)]
    spark.createDataFrame(stamps, "updated_at string").write.parquet(f"{scratch}/atualizacoes.parquet")
    assert sorted(tuple(r) for r in jobs.format_timestamps(spark, scratch).collect()) == [
        ("2026-01-31 23:59:59", "31/01/2026", "relatorio_horas_20260131.html"),
        ("2026-02-01 00:00:00", "01/02/2026", "relatorio_horas_20260201.html"),
        ("2026-02-01 00:00:00", "01/02/2026", "relatorio_horas_20260201.html"),
    ]
