"""Worksheet exports of time entries, read as a text grid.

A worksheet hands every cell over as text and reports a blank cell as empty
text.  The grid keeps that: no column is parsed, trimmed or dropped, and a
missing cell (a short line) becomes ``""`` as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horimetro.operators.cleaning import sheet_grid


def read_sheet_export(
    spark: SparkSession,
    paths: str | Sequence[str],
    multi_line: bool = True,
    lower_case_header: bool = True,
) -> DataFrame:
    """Read CSV exports of a worksheet (first line is the header) as a text grid.

    Every column is read as text (no type inference), doubled quotes inside
    quoted cells are unescaped, and blank or missing cells become ``""``.
    Quoted cells may span lines, so each file is read in one task; with
    ``multi_line`` off large files are split, and no cell may hold a newline.
    """
    raw = spark.read.csv(
        list(paths) if not isinstance(paths, str) else paths,
        header=True,
        inferSchema=False,
        escape='"',
        multiLine=multi_line,
    )
    if lower_case_header:
        raw = raw.select([F.col(f"`{c}`").alias(c.lower()) for c in raw.columns])
    return sheet_grid(raw)


def scan_sheet_grid(table: DataFrame) -> DataFrame:
    """The worksheet table as a text grid: text cells unchanged, nulls as ``""``."""
    return sheet_grid(table)
