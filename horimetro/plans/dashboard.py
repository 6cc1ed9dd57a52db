"""The dashboard: KPIs, hour breakdowns, detail rows and the plan comparison for one selection.

The breakdowns come from one grouping-sets aggregation (one scan, one
shuffle).  The comparison filters *both* sides: the plan by the
professional and client selections (never the period), the hours by all
three, and floors the balance at zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.operators.aggregates import breakdowns, hours_cube
from horimetro.operators.allocation import comparison_table, plan_vs_actual, remaining_clipped
from horimetro.operators.ranking import order_by_stack_total
from horimetro.operators.reshape import unpivot_spent_remaining
from horimetro.operators.selection import ALL, Selection, slice_allocation, slice_dashboard
from horimetro.operators.cleaning import valid_periods
from horimetro.sources.store import TableStore, stage

COMPARISON_COLUMNS = (
    S.PROFISSIONAL, S.CLIENTE, S.MES_ATUAL, S.HORAS_MES, S.HORAS_ALOCADAS, S.HORAS_GASTAS, S.HORAS_RESTANTES,
)


def plan_vs_actual_dashboard(
    plan: DataFrame,
    valid: DataFrame,
    professionals: Selection = ALL,
    clients: Selection = ALL,
    periods: Selection = ALL,
) -> DataFrame:
    """Selected plan lines with the selected hours spent per pair; balance floored at zero.

    Hours without a plan line appear nowhere, and with the default
    selections plan lines whose professional or client has no valid hours
    are hidden, as the dashboard offers only names found in the hours.
    ``valid`` may be the fact rows or a cube of them (:func:`hours_cube`).
    """
    lines = slice_allocation(plan, valid, professionals, clients)
    rows = slice_dashboard(valid, professionals, clients, periods)
    compared = plan_vs_actual(lines, rows)
    return compared.withColumn(S.HORAS_RESTANTES, remaining_clipped()).select(*COMPARISON_COLUMNS)


@dataclass
class Dashboard:
    """Every table the dashboard shows; all are lazy DataFrames."""

    details: DataFrame
    breakdowns: DataFrame
    comparison: DataFrame | None
    comparison_table: DataFrame | None
    stacked: DataFrame | None
    stack_order: DataFrame | None

    def long_table(self) -> DataFrame:
        """Breakdowns and, when a plan exists, one ``plano`` row per comparison line."""
        base = self.breakdowns.select(
            "dimension",
            "key1",
            "key2",
            "registros",
            "horas",
            "profissionais",
            F.lit(None).cast("double").alias(S.HORAS_ALOCADAS),
            F.lit(None).cast("double").alias(S.HORAS_RESTANTES),
        )
        if self.comparison is None:
            return base
        plan_rows = self.comparison.select(
            F.lit("plano").alias("dimension"),
            F.col(S.PROFISSIONAL).alias("key1"),
            F.col(S.CLIENTE).alias("key2"),
            F.lit(None).cast("long").alias("registros"),
            F.col(S.HORAS_GASTAS).alias("horas"),
            F.lit(None).cast("long").alias("profissionais"),
            S.HORAS_ALOCADAS,
            S.HORAS_RESTANTES,
        )
        return base.unionByName(plan_rows)


def dashboard(
    valid: DataFrame,
    plan: DataFrame | None,
    professionals: Selection = ALL,
    clients: Selection = ALL,
    periods: Selection = ALL,
    cube: DataFrame | None = None,
) -> Dashboard:
    """Build the dashboard for one selection; the comparison is absent without a stored plan.

    The valid entries are reduced to a cube of hours and counts per
    professional, client, period and area.  The breakdowns, the plan
    filter's name lists and the spent hours all read that cube, which is
    written once to the shared folder, so the fact rows are scanned once
    however many tables the dashboard shows.
    Only the detail rows read the facts again, lazily.  With a ``cube`` at hand, such as
    the stored summary of hours, nothing else reads them at all.
    """
    keys = [S.PROFISSIONAL, S.CLIENTE_CONCATENADO, S.MES_ANO, S.AREA]
    if cube is None:
        cube = stage(hours_cube(valid, keys), "dashboard")
    details = slice_dashboard(valid, professionals, clients, periods)
    selected = slice_dashboard(cube, professionals, clients, periods)
    comparison = table = stacked = order = None
    if plan is not None:
        comparison = plan_vs_actual_dashboard(plan, cube, professionals, clients, periods)
        table = comparison_table(comparison)
        stacked = unpivot_spent_remaining(comparison)
        order = order_by_stack_total(stacked)
    return Dashboard(details, breakdowns(selected, counts="registros"), comparison, table, stacked, order)


def dashboard_from_store(
    store: TableStore,
    professionals: Selection = ALL,
    clients: Selection = ALL,
    periods: Selection = ALL,
    use_cube: bool = False,
) -> Dashboard | None:
    """The dashboard over the stored tables; ``None`` when no hours are stored yet.

    Reads the stored hours (valid periods only) and, when a plan is stored,
    adds the comparison.  On a table stored by period, the period check and
    the period selection prune whole folders.  ``use_cube`` takes all figures from the
    stored summary of hours, which every load must then have updated (``ingest.add_to_cube``).
    """
    hours = store.read(S.HOURS_TABLE)
    if hours is None:
        return None
    cube = store.read(S.CUBE_TABLE) if use_cube else None
    if cube is not None:
        cube = cube.withColumnRenamed("horas", S.HORAS)
    return dashboard(valid_periods(hours), store.read(S.PLAN_TABLE), professionals, clients, periods, cube)
