"""The explorer: profile any stored table, filter it by column and count the rows kept."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from horimetro.operators.aggregates import column_statistics, numeric_columns, text_columns
from horimetro.operators.selection import dynamic_predicate


@dataclass
class Exploration:
    profile: DataFrame
    filtered: DataFrame
    counts: DataFrame


def explore(table: DataFrame, filters: Mapping[str, object] | None = None) -> Exploration:
    """Profile ``table`` (unfiltered), apply ``filters`` and count total and kept rows.

    Filter domains and constancy always come from the unfiltered table, so filters never
    cascade.  A filter on a constant numeric column has no effect, and which columns are
    constant is known only at the end of the scan.  So rows are counted by which filters
    they pass, and the counts that matter are added up afterwards: one scan gives the
    profile and both counts.
    """
    spark = table.sparkSession
    filters = dict(filters or {})
    conditions = [dynamic_predicate(table, {c: wanted}, set()) for c, wanted in filters.items()]
    # One row per text column and per combination of filters that occurs.
    found = column_statistics(table, conditions).collect()
    texts = {r["coluna"]: r["valores"] for r in found if r["coluna"] is not None}
    rows = [r for r in found if r["coluna"] is None]
    profile = [(c, "texto", texts.get(c, 0), None, None, None) for c in text_columns(table)]
    constant = set()
    nan_last = lambda x: (x != x, x)
    for i, column in enumerate(numeric_columns(table)):
        lo = min((r[f"lo{i}"] for r in rows if r[f"lo{i}"] is not None), key=nan_last, default=None)
        hi = max((r[f"hi{i}"] for r in rows if r[f"hi{i}"] is not None), key=nan_last, default=None)
        same = None if lo is None else lo == hi or lo != lo
        if same:
            constant.add(column)
        profile.append((column, "numero", None, lo, hi, same))
    matters = [i for i, c in enumerate(filters) if c not in constant]
    kept = sum(r["linhas"] for r in rows if all(r["passou"][i] == "1" for i in matters))
    return Exploration(
        spark.createDataFrame(
            profile, "coluna string, tipo string, valores bigint, minimo double, maximo double, constante boolean"
        ),
        table.where(dynamic_predicate(table, filters, constant)),
        spark.createDataFrame([(sum(r["linhas"] for r in rows), kept)], "linhas bigint, filtradas bigint"),
    )
