"""Cleaning of worksheet time entries and the period check.

The cleaned table keeps every input row (repeats are real double
submissions and malformed periods are stored), and reports read only the rows
whose period label passes :func:`valid_periods`.  All steps are narrow column
expressions, so cleaning never shuffles and Catalyst prunes the columns a
query does not use straight down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horimetro import schema as S
from horimetro.functions import (
    coerce_number,
    is_valid_period,
    parse_decimal_comma,
    period_key,
    strip_white_space,
)
from horimetro.functions.periods import WHITE_SPACE_CLASS


def sheet_grid(raw: DataFrame) -> DataFrame:
    """The worksheet as a text grid: every text cell kept exactly, nulls as ``""``.

    The worksheet reports blank cells as empty text, so a blank name is a
    value of its own rather than a missing one.  Non-text columns (the
    submission timestamp) pass unchanged.
    """
    text_cols = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)}
    return raw.select(
        [F.coalesce(F.col(c), F.lit("")).alias(c) if c in text_cols else F.col(c) for c in raw.columns]
    )


def clean_hours(raw: DataFrame) -> DataFrame:
    """Cleaned time entries: hours and minutes parsed, month and year stripped, period built.

    * ``horas_em_minutos`` (which holds hours) accepts a decimal comma and is
      rounded to one place, so sums of cleaned rows are multiples of 0.1.
    * ``minuto`` is parsed without comma handling (``7,5`` is 0).
    * ``mes`` and ``ano`` lose surrounding white space, Unicode included, and
      ``mes_ano`` is ``MM/YYYY`` with the month zero-filled only below two
      characters.

    Columns other than the known ones pass through unchanged after the
    required ones.
    """
    S.require_columns(raw, S.HOURS_REQUIRED, "time entries")
    grid = sheet_grid(raw)
    mes = strip_white_space(S.MES)
    ano = strip_white_space(S.ANO)
    known = {
        S.MES: mes,
        S.ANO: ano,
        S.MINUTO: coerce_number(S.MINUTO),
        S.HORAS: parse_decimal_comma(S.HORAS),
    }
    cols = [known[c].alias(c) if c in known else F.col(c) for c in grid.columns]
    cols.append(period_key(mes, ano).alias(S.MES_ANO))
    return grid.select(cols)


def valid_periods(cleaned: DataFrame) -> DataFrame:
    """Cleaned entries whose period label is two digits, ``/``, four digits.

    Only the shape is checked: ``13/2025`` and ``00/2025`` pass, while
    ``jan/2024``, ``123/2024`` and ``03/24`` are stored but hidden.
    """
    return cleaned.where(is_valid_period(S.MES_ANO))


def valid_entries(raw: DataFrame) -> DataFrame:
    """Cleaned entries with a valid period, checked on the raw month and year cells.

    The same rows as ``valid_periods(clean_hours(raw))``, without building the
    label of every row first: the month may have up to two digits, the year has
    four, and white space around them doesn't count.
    """
    S.require_columns(raw, S.HOURS_REQUIRED, "time entries")
    ws = WHITE_SPACE_CLASS
    month = F.coalesce(F.col(S.MES), F.lit("")).rlike(rf"\A{ws}*[0-9]{{0,2}}{ws}*\z")
    year = F.coalesce(F.col(S.ANO), F.lit("")).rlike(rf"\A{ws}*[0-9]{{4}}{ws}*\z")
    return clean_hours(raw.where(month & year))


def invalid_period_rows(cleaned: DataFrame) -> DataFrame:
    """Quarantine view: the stored entries that every report hides."""
    return cleaned.where(~is_valid_period(S.MES_ANO))
