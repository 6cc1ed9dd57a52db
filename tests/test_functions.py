import math

import pytest
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.operators.cleaning import clean_hours, valid_entries, valid_periods
from horimetro.functions import (
    coerce_number,
    format_count,
    format_hours3,
    format_ptbr,
    format_whole_percent,
    is_valid_period,
    parse_decimal_comma,
    parse_number,
    period_key,
    period_order_key,
    round1,
    strip_white_space,
)
from horimetro.operators.cleaning import clean_hours, valid_periods

from tests import fixtures as FX


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"i int, {schema}")
    return [r[0] for r in df.orderBy("i").select(expr.alias("out")).collect()]


def test_cleaning_of_hand_made_rows(spark):
    cleaned = clean_hours(FX.raw_hours(spark)).orderBy(F.col("data").cast("int")).collect()
    assert [r.minuto for r in cleaned] == FX.EXPECTED_MINUTES
    assert [r.horas_em_minutos for r in cleaned] == FX.EXPECTED_HOURS
    assert [r.mes_ano for r in cleaned] == FX.EXPECTED_PERIODS
    valid = {r.data for r in valid_periods(clean_hours(FX.raw_hours(spark))).collect()}
    assert [str(i) in valid for i in range(len(FX.RAW_HOURS))] == FX.EXPECTED_VALID


@pytest.mark.parametrize(
    "value, expected",
    [(0.25, 0.2), (0.75, 0.8), (1.25, 1.2), (-0.25, -0.2), (2.5, 2.5), (-0.04, 0.0), (3.3499999999999996, 3.4)],
)
def test_round1_is_half_to_even_after_scaling(spark, value, expected):
    # 3.3499999999999996 * 10 is exactly 33.5 in binary floating point, so it rounds to 34.0.
    out = _values(spark, [(value,)], "x double", round1("x"))[0]
    assert out == expected
    assert math.copysign(1.0, out) == math.copysign(1.0, expected) or expected != 0.0


def test_round1_never_gives_negative_zero(spark):
    out = _values(spark, [(-0.01,)], "x double", round1("x"))[0]
    assert out == 0.0 and math.copysign(1.0, out) == 1.0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1,5", 1.5), ("0,25", 0.2), ("0,75", 0.8), (" 2,5 ", 2.5), ("-0,5", -0.5), ("2.150,0", 0.0),
        ("1.234,5", 0.0), ("n/d", 0.0), ("8d", 0.0), ("#N/A", 0.0), ("", 0.0), (None, 0.0), ("inf", 0.0),
        ("nan", 0.0), ("1e1", 10.0), (".5", 0.5), ("5.", 5.0), ("0x1p3", 0.0), ("1f", 0.0),
    ],
)
def test_parse_decimal_comma(spark, text, expected):
    assert _values(spark, [(text,)], "t string", parse_decimal_comma("t"))[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("90", 90.0), (" 90", 90.0), ("22.5", 22.5), ("-60", -60.0), ("7,5", 0.0), ("abc", 0.0), ("-", 0.0), ("", 0.0)],
)
def test_coerce_number_has_no_comma_handling(spark, text, expected):
    assert _values(spark, [(text,)], "t string", coerce_number("t"))[0] == expected


def test_parse_number_does_not_round(spark):
    assert _values(spark, [("37.5",), ("12,5",), ("50%",)], "t string", parse_number("t")) == [37.5, 0.0, 0.0]


def test_strip_white_space_handles_unicode_spaces(spark):
    rows = [(" 3 ",), (" 3 ",), ("\t2024　",), ("1O",), ("a b",)]
    assert _values(spark, rows, "t string", strip_white_space("t")) == ["3", "3", "2024", "1O", "a b"]


@pytest.mark.parametrize(
    "mes, ano, label",
    [("3", "2024", "03/2024"), ("", "2024", "00/2024"), ("123", "2024", "123/2024"), ("jan", "2024", "jan/2024"),
     ("3", "24", "03/24"), ("12", "2024", "12/2024")],
)
def test_period_key_fills_only_short_months(spark, mes, ano, label):
    assert _values(spark, [(mes, ano)], "m string, y string", period_key("m", "y"))[0] == label


@pytest.mark.parametrize(
    "label, valid",
    [("13/2025", True), ("00/2025", True), ("jan/2024", False), ("123/2024", False), ("03/24", False),
     ("03/2024\n", False), ("１２/2024", False), ("03/", False)],
)
def test_period_check_is_shape_only(spark, label, valid):
    assert _values(spark, [(label,)], "t string", is_valid_period("t"))[0] is valid


def test_period_order_is_year_then_month(spark):
    labels = ["13/2025", "01/2025", "12/2024", "00/2025"]
    df = spark.createDataFrame([(x,) for x in labels], "m string")
    ordered = [r.m for r in df.orderBy(period_order_key("m")).collect()]
    assert ordered == ["12/2024", "00/2025", "01/2025", "13/2025"]


@pytest.mark.parametrize(
    "value, text",
    [(1234.5, "1.234,5"), (-12.4, "-12,4"), (0.25, "0,2"), (9.96, "10,0"), (-0.5, "-0,5"), (0.0, "0,0"),
     (1234567.0, "1.234.567,0")],
)
def test_format_ptbr(spark, value, text):
    assert _values(spark, [(value,)], "x double", format_ptbr("x"))[0] == text


def test_metric_formats(spark):
    assert _values(spark, [(11.5,), (-1.0,)], "x double", format_hours3("x")) == ["11.500h", "-1.000h"]
    assert _values(spark, [(80.4,), (-5.2,), (12.5,), (-0.3,)], "x double", format_whole_percent("x")) == [
        "80%", "-5%", "12%", "0%",
    ]
    assert _values(spark, [(1240,), (5,)], "n long", format_count("n")) == ["1,240", "5"]


def test_raw_cells_and_labels_agree_on_valid_periods(spark, odd):
    # Made-up month and year cells, with white space and malformed values.
    cells = ["1", "01", " 3 ", " 3", "", None, "13", "123", "jan", "1O", " 3 ", "1 2", "3\n"]
    years = ["2024", "2024 ", "24", "20245", None, "", "ano", " 2024"]
    base = {c: "" for c in S.HOURS_REQUIRED}
    rows = [tuple({**base, S.MES: m, S.ANO: y}.values()) for m in cells for y in years]
    made = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in base))
    for raw in (made, spark.read.parquet(f"{odd}/{S.RAW_HOURS}.parquet")):
        by_label, by_cells = valid_periods(clean_hours(raw)), valid_entries(raw)
        assert by_label.exceptAll(by_cells).isEmpty() and by_cells.exceptAll(by_label).isEmpty()
