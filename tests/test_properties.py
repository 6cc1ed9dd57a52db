"""Column expressions against plain-Python versions, on random batches of values."""

import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from horimetro.functions import format_ptbr, parse_number, period_key, round1, strip_white_space

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])

NUMBER = re.compile(r"[ \t\n\x0b\x0c\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\x0c\r]*")
# Characters Python's str.strip() removes by default.
PY_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def _column(spark, values, ddl, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {ddl}")
    return [r[0] for r in df.orderBy("i").select(expr.alias("out")).collect()]


def py_parse(text):
    if text is None or NUMBER.fullmatch(text) is None:
        return 0.0
    return float(text)


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=50, max_size=300))
def test_round1_matches_scaled_round_half_even(spark, values):
    got = _column(spark, values, "double", round1("v"))
    want = [float(np.rint(v * 10) / 10) + 0.0 for v in values]
    assert got == want


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789.,+-eE xa\t", max_size=8), min_size=50, max_size=300))
def test_parse_number_matches_python(spark, values):
    got = _column(spark, values, "string", parse_number("v"))
    assert got == [py_parse(v) for v in values]


@SETTINGS
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False), min_size=50, max_size=300))
def test_format_ptbr_matches_python_format(spark, values):
    got = _column(spark, values, "double", format_ptbr("v"))
    want = [format(v, ",.1f").translate(str.maketrans(",.", ".,")) for v in values]
    assert got == want


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.text(alphabet=" \t\u00a0\u2003\u3000\x1c0123jan", max_size=5),
            st.text(alphabet=" \t\u00a0\u2003" + "0123456789", max_size=6),
        ),
        min_size=50,
        max_size=300,
    )
)
def test_period_key_matches_python_strip_and_pad(spark, values):
    month = strip_white_space(F.split_part("v", F.lit("|"), F.lit(1)))
    year = strip_white_space(F.split_part("v", F.lit("|"), F.lit(2)))
    got = _column(spark, [f"{m}|{y}" for m, y in values], "string", period_key(month, year))
    want = []
    for m, y in values:
        m, y = m.strip(PY_SPACE), y.strip(PY_SPACE)
        want.append((m.zfill(2) if len(m) < 2 else m) + "/" + y)
    assert got == want
