"""Printed forms of hours, shares, counts and dates, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from horimetro.functions.numbers import round1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_ptbr(x: Column | str) -> Column:
    """Brazilian number text with one decimal: ``1.234,5``, ``-0,5``, ``10,0``.

    ``format_number`` groups with ``,`` and rounds the double half to even on
    its exact value; swapping ``,`` and ``.`` gives the Brazilian form.
    """
    return F.translate(F.format_number(_col(x), 1), ",.", ".,")


def format_hours3(x: Column | str) -> Column:
    """Hours rounded to one place, printed with three decimals and ``h``."""
    return F.format_string("%.3fh", round1(x))


def format_whole_percent(pct: Column | str) -> Column:
    """A share rounded to a whole number, ties to even, then ``%``."""
    return F.concat(F.rint(_col(pct)).cast("long").cast("string"), F.lit("%"))


def format_count(n: Column | str) -> Column:
    """A count with ``,`` every three digits, such as ``1,240``."""
    return F.format_number(_col(n), 0)


def stamp_date(stamp_text: Column | str) -> Column:
    """The date of a ``YYYY-MM-DD HH:MM:SS`` text stamp, without any time-zone shift."""
    return F.try_to_date(F.substring(_col(stamp_text), 1, 10), "yyyy-MM-dd")


def format_report_date(d: Column | str) -> Column:
    """A date or timestamp printed as ``dd/MM/yyyy``."""
    return F.date_format(_col(d), "dd/MM/yyyy")


def report_file_name(d: Column | str) -> Column:
    """File name of a report for a date: ``relatorio_horas_YYYYMMDD.html``."""
    return F.concat(F.lit("relatorio_horas_"), F.date_format(_col(d), "yyyyMMdd"), F.lit(".html"))


def format_stamp(ts: Column | str) -> Column:
    """A refresh timestamp printed as ``yyyy-MM-dd HH:mm:ss`` in the session time zone."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
