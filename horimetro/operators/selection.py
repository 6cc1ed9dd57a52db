"""Selections of the dashboard, the report and the explorer, as row filters.

A selection is either :data:`ALL` (every non-null value, which is the
default) or an explicit collection of values.  Membership is exact: case,
white space and Unicode form matter, an empty collection matches nothing and
null never matches.  Explicit lists become ``IN`` predicates that Catalyst
pushes to the Parquet scan; :data:`ALL` never collects the value domain to the
driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horimetro import schema as S

ALL = None  # the default selection: every non-null value

Selection = Iterable[str] | None


def member_of(column: Column | str, selection: Selection) -> Column:
    """Boolean column: the value is selected (``ALL`` keeps every non-null value)."""
    c = F.col(column) if isinstance(column, str) else column
    if selection is ALL:
        return c.isNotNull()
    values = list(selection)
    if not values:
        return F.lit(False)
    return c.isin(values)


def slice_dashboard(
    valid: DataFrame,
    professionals: Selection = ALL,
    clients: Selection = ALL,
    periods: Selection = ALL,
) -> DataFrame:
    """Detail rows of the dashboard: valid entries matching all three selections."""
    return valid.where(
        member_of(S.PROFISSIONAL, professionals)
        & member_of(S.CLIENTE_CONCATENADO, clients)
        & member_of(S.MES_ANO, periods)
    )


def slice_report(valid: DataFrame, periods: Selection = ALL, professionals: Selection = ALL) -> DataFrame:
    """Rows behind the report: period and professional selections; clients are never filtered."""
    return valid.where(member_of(S.MES_ANO, periods) & member_of(S.PROFISSIONAL, professionals))


def slice_allocation(
    plan: DataFrame,
    valid: DataFrame,
    professionals: Selection = ALL,
    clients: Selection = ALL,
) -> DataFrame:
    """Plan lines kept by the dashboard's professional and client selections.

    The dashboard offers only names that occur in the valid hours, so the
    default ``ALL`` means "any professional with valid hours" and,
    separately, "any client with valid hours".  Those are two independent
    left-semi joins against distinct name lists (partially aggregated before
    the shuffle); an explicit list is a plain ``IN`` filter.  The period
    selection never applies to the plan.
    """
    out = plan
    for plan_col, hours_col, selection in (
        (S.PROFISSIONAL, S.PROFISSIONAL, professionals),
        (S.CLIENTE, S.CLIENTE_CONCATENADO, clients),
    ):
        if selection is ALL:
            names = valid.select(F.col(hours_col).alias(plan_col)).where(F.col(plan_col).isNotNull()).distinct()
            out = out.join(names, on=plan_col, how="left_semi")
        else:
            out = out.where(member_of(plan_col, selection))
    return out.select(*plan.columns)


def filter_by_values(table: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose value in a text column is one of ``values`` (nulls never match)."""
    return table.where(member_of(column, values))


def filter_by_range(table: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value in a numeric column lies in the closed range ``[lo, hi]``."""
    return table.where(F.col(column).between(F.lit(float(lo)), F.lit(float(hi))))


def constant_numeric_columns(table: DataFrame, columns: Sequence[str]) -> set[str]:
    """Numeric columns whose minimum equals their maximum over the whole table.

    One aggregation computes the bounds of every requested column in a single
    scan; only the one-row result reaches the driver.
    """
    if not columns:
        return set()
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = table.agg(*aggs).first()
    constant = set()
    for i, c in enumerate(columns):
        lo, hi = row[2 * i], row[2 * i + 1]
        if lo is not None and lo == hi:
            constant.add(c)
    return constant


def dynamic_predicate(
    table: DataFrame, filters: Mapping[str, object], constant: set[str] | None = None
) -> Column:
    """The explorer's filter as one boolean column (see :func:`filter_dynamic`).

    ``constant`` names the numeric columns known to be constant; when it is
    not given, it is computed from the table in one aggregation.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    numeric = [c for c in filters if isinstance(types.get(c), T.NumericType)]
    if constant is None:
        constant = constant_numeric_columns(table, numeric)
    predicates: list[Column] = []
    for column, spec in filters.items():
        if column not in types:
            raise KeyError(f"unknown column {column!r}")
        if isinstance(types[column], T.NumericType):
            if column in constant:
                continue
            lo, hi = spec
            predicates.append(F.col(column).between(F.lit(float(lo)), F.lit(float(hi))))
        else:
            predicates.append(member_of(column, list(spec)))
    return reduce(and_, predicates, F.lit(True))


def filter_dynamic(table: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Explorer filter: per-column value lists and numeric ranges, ANDed.

    Text columns take a list of values; numeric columns take a ``(lo, hi)``
    pair.  A numeric column that is constant over the unfiltered table gets
    no condition at all (so its nulls are kept), exactly as the explorer
    shows no slider for it.  Domains never cascade from other filters.  An
    empty mapping keeps every row.
    """
    return table.where(dynamic_predicate(table, filters))
