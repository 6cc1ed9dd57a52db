"""Number parsing and rounding as Spark column expressions.

Every hours figure in the project goes through :func:`round1`, and every text
cell that should hold a number goes through :func:`parse_number`.  Both stay
inside Catalyst (no Python UDF), so they are code-generated with the rest of
the stage and are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text cell is a number only when the whole cell has this shape: optional
# white space, optional sign, digits with an optional point and digits (or a
# point and digits), an optional exponent, optional white space.  Anything
# else (blank, "n/d", "8d", "inf", "nan", "0x1p3", "1.234,5") counts as 0.
NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round1(x: Column | str) -> Column:
    """Round to one decimal place, ties to even, with -0.0 printed as 0.0.

    ``F.round`` rounds half up and ``F.bround`` works on the decimal
    expansion, so both differ from scaling, rounding to the nearest even
    integer and unscaling, which is what the figures must match.
    """
    return F.rint(_col(x) * F.lit(10.0)) / F.lit(10.0) + F.lit(0.0)


def parse_number(text: Column | str) -> Column:
    """Parse a text cell as a double; cells that are not plain numbers give 0.0.

    The cell is checked against :data:`NUMBER_PATTERN` first, so the cast
    only ever sees well-formed numbers: it cannot fail under ANSI mode, and
    forms that a bare cast would accept (``1d``, ``nan``, ``Infinity``) are
    ruled out.  The cast itself drops the surrounding white space.
    """
    c = _col(text)
    return F.coalesce(F.when(c.rlike(NUMBER_PATTERN), c.cast("double")), F.lit(0.0))


def parse_decimal_comma(text: Column | str) -> Column:
    """Parse an hours cell that may use a decimal comma, rounded to one place.

    Every ``,`` becomes ``.`` before parsing, so ``1,5`` is 1.5 while a
    grouped ``1.234,5`` turns into ``1.234.5`` and counts as 0.
    """
    return round1(parse_number(F.translate(_col(text), ",", ".")))


def coerce_number(text: Column | str) -> Column:
    """Parse a minutes cell without comma handling, rounded to one place."""
    return round1(parse_number(text))
