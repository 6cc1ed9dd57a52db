"""Month and year cells, the ``MM/YYYY`` period label and its calendar order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when a cell is stripped: the set of
# Python's str.isspace, i.e. ASCII space and controls \t \n \v \f \r, the
# separators \x1c-\x1f, NEL U+0085, no-break space U+00A0, ogham space U+1680,
# U+2000-U+200A, line and paragraph separators U+2028 U+2029, narrow no-break
# space U+202F, medium mathematical space U+205F and ideographic space U+3000.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A valid period label: exactly two ASCII digits, a slash and four ASCII
# digits, with nothing before or after (``\z`` rather than ``$``, which would
# also accept a trailing newline).
VALID_PERIOD_PATTERN = r"\A[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    ``F.trim`` removes only ASCII spaces, so a month typed as ``"\\u00a03"``
    would keep its no-break space.
    """
    ws = WHITE_SPACE_CLASS
    return F.regexp_replace(_col(text), rf"\A{ws}+|{ws}+\z", "")


def period_key(month: Column | str, year: Column | str) -> Column:
    """``MM/YYYY`` from stripped month and year cells.

    The month is zero-filled only when it is shorter than two characters:
    ``F.lpad`` would also cut ``123`` down to ``12`` and invent a December.
    """
    m = _col(month)
    filled = F.when(F.length(m) < 2, F.lpad(m, 2, "0")).otherwise(m)
    return F.concat(filled, F.lit("/"), _col(year))


def is_valid_period(label: Column | str) -> Column:
    """True when the label has the shape two digits, slash, four digits."""
    return _col(label).rlike(VALID_PERIOD_PATTERN)


def period_order_key(label: Column | str) -> Column:
    """Sort key ``YYYYMM`` of a valid label: year first, then month, as text."""
    c = _col(label)
    return F.concat(F.substring(c, 4, 4), F.substring(c, 1, 2))
