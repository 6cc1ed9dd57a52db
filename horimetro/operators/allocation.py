"""The staffing plan and its comparison with the hours actually spent.

The plan is one row per CSV line; nothing makes (professional, client)
unique, and every repeated line keeps the full hours of its pair.  Spent
hours are aggregated per pair *before* the join, so the join sees one row per
pair on the actuals side whatever the fact-table size.  The join is a left
outer equi-join from the plan: Catalyst cannot broadcast the preserved
(plan) side, and adaptive execution turns the shuffle join into a broadcast
of the actuals when their measured size is small, falling back to a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.functions import parse_number, round1

PAIR_KEY = "pair"
CONCAT_KEY = "concat"

_SPENT = "__spent"


def coerce_allocation_columns(cells: DataFrame) -> DataFrame:
    """Plan cells with each known numeric column present parsed to a double.

    Cells that are not plain numbers (``50%``, ``12,5``, ``n/a``, blank)
    become 0; nothing is rounded.  Absent known columns stay absent and
    every other column passes unchanged.
    """
    numeric = set(S.PLAN_NUMERIC_COLUMNS)
    return cells.select([parse_number(c).alias(c) if c in numeric else F.col(c) for c in cells.columns])


def allocated_hours_column() -> Column:
    """Allocated hours of the current month: ``(mes_atual / 100) * horas_mes``, unrounded."""
    return (F.col(S.MES_ATUAL) / F.lit(100.0)) * F.col(S.HORAS_MES)


def with_allocated_hours(plan: DataFrame) -> DataFrame:
    return plan.withColumn(S.HORAS_ALOCADAS, allocated_hours_column())


def spent_by_pair(rows: DataFrame, key: str = PAIR_KEY) -> DataFrame:
    """Unrounded hours per professional and client (or per glued key) of the given rows."""
    if key == PAIR_KEY:
        return rows.groupBy(S.PROFISSIONAL, S.CLIENTE_CONCATENADO).agg(F.sum(S.HORAS).alias(_SPENT))
    if key == CONCAT_KEY:
        glued = F.concat(F.col(S.PROFISSIONAL), F.col(S.CLIENTE_CONCATENADO))
        return rows.groupBy(glued.alias("__key")).agg(F.sum(S.HORAS).alias(_SPENT))
    raise ValueError(f"unknown join key {key!r}; use {PAIR_KEY!r} or {CONCAT_KEY!r}")


def plan_vs_actual(plan: DataFrame, rows: DataFrame, key: str = PAIR_KEY) -> DataFrame:
    """Every line of ``plan`` with its allocated hours and the hours its pair spent in ``rows``.

    ``key="pair"`` matches professional and client exactly as two columns.
    ``key="concat"`` matches them glued with no separator, so ``Ana`` +
    ``Beta`` and ``AnaB`` + ``eta`` share one sum, as a single text key would.
    A null name matches nothing.  ``horas_gastas`` is the matched sum rounded
    to one place, 0.0 when nothing matched.
    """
    spent = spent_by_pair(rows, key)
    planned = with_allocated_hours(plan)
    if key == PAIR_KEY:
        cond = (planned[S.PROFISSIONAL] == spent[S.PROFISSIONAL]) & (
            planned[S.CLIENTE] == spent[S.CLIENTE_CONCATENADO]
        )
    else:
        cond = F.concat(planned[S.PROFISSIONAL], planned[S.CLIENTE]) == spent["__key"]
    joined = planned.join(spent, cond, "left")
    out_cols = [planned[c] for c in planned.columns]
    return joined.select(*out_cols, round1(F.coalesce(spent[_SPENT], F.lit(0.0))).alias(S.HORAS_GASTAS))


def remaining_signed() -> Column:
    """Report balance: allocated minus spent, rounded to one place, may be negative."""
    return round1(F.col(S.HORAS_ALOCADAS) - F.col(S.HORAS_GASTAS))


def remaining_clipped() -> Column:
    """Dashboard balance: the report balance floored at zero."""
    return F.greatest(remaining_signed(), F.lit(0.0))


def with_utilization(comparison: DataFrame, warn_at: float = 90.0, over_at: float = 100.0) -> DataFrame:
    """Percent used and budget status of each plan line.

    ``pct_usado`` is spent over allocated times 100 when allocated is above
    zero, else 0, so hours spent against a zero allocation stay on track.
    Above ``over_at`` is over budget (``over``/``Excedido``); from
    ``warn_at`` up to and including ``over_at`` is attention
    (``warn``/``Atenção``); below is on track (``ok``/``No prazo``).
    """
    alloc = F.col(S.HORAS_ALOCADAS)
    pct = F.when(alloc > 0, F.col(S.HORAS_GASTAS) / alloc * F.lit(100.0)).otherwise(F.lit(0.0))
    out = comparison.withColumn(S.PCT_USADO, pct)
    p = F.col(S.PCT_USADO)
    code = F.when(p > over_at, F.lit("over")).when(p >= warn_at, F.lit("warn")).otherwise(F.lit("ok"))
    label = (
        F.when(p > over_at, F.lit("Excedido")).when(p >= warn_at, F.lit("Atenção")).otherwise(F.lit("No prazo"))
    )
    return out.withColumn("codigo", code).withColumn("status", label)


def comparison_label() -> Column:
    """``professional / client``; null when either name is null."""
    return F.concat(F.col(S.PROFISSIONAL), F.lit(" / "), F.col(S.CLIENTE))


def comparison_table(dashboard_comparison: DataFrame) -> DataFrame:
    """Dashboard comparison table: label, plan keys, shares and the three hour figures."""
    return dashboard_comparison.select(
        comparison_label().alias("rotulo"),
        S.PROFISSIONAL,
        S.CLIENTE,
        S.MES_ATUAL,
        S.HORAS_MES,
        S.HORAS_ALOCADAS,
        S.HORAS_GASTAS,
        S.HORAS_RESTANTES,
    )


def total_remaining(report_comparison: DataFrame) -> DataFrame:
    """One row: net remaining hours of the plan, overruns offsetting slack (0.0 without lines)."""
    return report_comparison.agg(
        round1(F.coalesce(F.sum(S.HORAS_RESTANTES), F.lit(0.0))).alias("saldo")
    )
