"""The hours report for a period and professional selection, as tables.

The report never filters clients and never filters the plan: every plan
line is compared with the selected hours, so a deselected professional shows
0 spent, and the balance is signed so overruns offset slack in the net
figure.  A report is a snapshot: :meth:`Report.freeze` stores its tables so
later loads do not change it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.functions import format_count, format_ptbr, format_report_date, round1
from horimetro.operators.aggregates import attach_scalars, hours_cube, kpis, period_span
from horimetro.operators.allocation import plan_vs_actual, remaining_signed, total_remaining, with_utilization
from horimetro.operators.ranking import with_positions
from horimetro.operators.cleaning import valid_periods
from horimetro.operators.selection import ALL, Selection, slice_report
from horimetro.sources.store import TableStore, stage

REPORT_COMPARISON_COLUMNS = (
    S.PROFISSIONAL, S.CLIENTE, S.MES_ATUAL, S.HORAS_MES, S.HORAS_ALOCADAS, S.HORAS_GASTAS, S.HORAS_RESTANTES,
)


def plan_vs_actual_report(plan: DataFrame, rows: DataFrame, key: str = "pair") -> DataFrame:
    """Every plan line with the hours its pair spent in ``rows``; signed balance."""
    compared = plan_vs_actual(plan, rows, key)
    return compared.withColumn(S.HORAS_RESTANTES, remaining_signed()).select(*REPORT_COMPARISON_COLUMNS)


def assignment_status(plan: DataFrame, rows: DataFrame) -> DataFrame:
    """Every plan line: allocated, spent, signed balance, percent used and budget status."""
    compared = with_utilization(plan_vs_actual_report(plan, rows))
    return compared.select(*REPORT_COMPARISON_COLUMNS, S.PCT_USADO, "status")


def _ptbr_hours(c) -> F.Column:
    return F.concat(format_ptbr(c), F.lit("h"))


def report_sections(rows: DataFrame) -> DataFrame:
    """Ranked per-professional and per-client sections with shares of the largest group and totals.

    Hours are first summed per pair, then one grouping-sets pass over the
    pairs builds both sections.  The largest group and the
    total of each section come from a two-row aggregate that is broadcast
    back.  No rows at all when nothing is selected.
    """
    p, c = S.PROFISSIONAL, S.CLIENTE_CONCATENADO
    pairs = rows.groupBy(p, c).agg(F.sum(S.HORAS).alias(S.HORAS))
    grouped = pairs.groupingSets([[p], [c]], p, c).agg(F.sum(S.HORAS).alias("__sum"), F.grouping_id().alias("__gid"))
    groups = grouped.select(
        F.when(F.col("__gid") == 0b01, F.lit("profissional")).otherwise(F.lit("cliente")).alias("secao"),
        F.when(F.col("__gid") == 0b01, F.col(p)).otherwise(F.col(c)).alias("nome"),
        round1(F.col("__sum")).alias("horas"),
    ).where(F.col("nome").isNotNull())
    per_section = groups.groupBy("secao").agg(F.max("horas").alias("__max"), F.sum("horas").alias("__total"))
    ranked = with_positions(groups, [F.col("horas").desc(), F.col("nome").asc()], partition_by=["secao"])
    shares = ranked.join(F.broadcast(per_section), "secao").select(
        "secao",
        "nome",
        "horas",
        "posicao",
        F.when(F.col("__max") > 0, F.rint(F.col("horas") * F.lit(100.0) / F.col("__max")))
        .otherwise(F.lit(0.0))
        .cast("long")
        .alias("pct"),
        format_ptbr("horas").alias("horas_txt"),
    )
    totals = per_section.select(
        "secao",
        F.lit(None).cast("string").alias("nome"),
        round1(F.col("__total")).alias("horas"),
        F.lit(None).cast("int").alias("posicao"),
        F.lit(None).cast("long").alias("pct"),
        format_ptbr(round1(F.col("__total"))).alias("horas_txt"),
    )
    return shares.unionByName(totals)


def report_summary(
    rows: DataFrame,
    plan: DataFrame | None,
    report_date: _dt.date,
    counts: str | None = None,
) -> DataFrame:
    """One row: span, entry count, hours, professionals and net plan balance, with printed forms.

    ``rows`` are the selected entries (see :func:`slice_report`), or a cube
    of them with ``counts="registros"``; the whole plan is compared with
    them.  ``saldo`` is null when there is no plan.
    """
    head = attach_scalars(kpis(rows, counts), period_span(rows))
    if plan is not None:
        head = attach_scalars(head, total_remaining(plan_vs_actual_report(plan, rows)))
    else:
        head = head.withColumn("saldo", F.lit(None).cast("double"))
    return head.select(
        "periodo",
        "registros",
        "horas",
        "profissionais",
        "saldo",
        _ptbr_hours("horas").alias("horas_txt"),
        F.when(F.col("saldo").isNotNull(), _ptbr_hours("saldo")).alias("saldo_txt"),
        format_count("registros").alias("registros_txt"),
        format_report_date(F.lit(report_date)).alias("data_txt"),
    )


@dataclass
class Report:
    """The report's tables: header, ranked sections and plan statuses (``None`` without a plan)."""

    summary: DataFrame
    sections: DataFrame
    statuses: DataFrame | None

    def freeze(
        self,
        store: TableStore,
        prefix: str = "relatorio",
        tables: tuple[str, ...] = ("summary", "sections", "statuses"),
    ) -> Report:
        """Store the report's tables as snapshots and return the stored copies.

        ``tables`` names the ones to keep; the others are returned as they
        are (lazy), so a caller that needs one table pays for one write.
        """
        frozen = {}
        for name in ("summary", "sections", "statuses"):
            df = getattr(self, name)
            if df is None or name not in tables:
                frozen[name] = df
                continue
            table = f"{prefix}_{name}"
            store.overwrite(df, table, allow_empty=True)
            frozen[name] = store.read(table)
        return Report(**frozen)


def report_tables(
    valid: DataFrame,
    plan: DataFrame | None,
    report_date: _dt.date,
    periods: Selection = ALL,
    professionals: Selection = ALL,
) -> Report:
    """Build the report for a period and professional selection.

    The valid entries are reduced once to a cube of hours and counts per
    professional, client and period, written to the shared folder; the
    header, the sections and the plan statuses all read that cube.  A report
    is usually frozen, i.e. its tables are written one after another, so the
    cube is always staged: otherwise every write would scan the facts again.
    """
    keys = [S.PROFISSIONAL, S.CLIENTE_CONCATENADO, S.MES_ANO]
    cube = stage(hours_cube(valid, keys), "report")
    rows = slice_report(cube, periods, professionals)
    statuses = assignment_status(plan, rows) if plan is not None else None
    return Report(report_summary(rows, plan, report_date, counts="registros"), report_sections(rows), statuses)


def report_from_store(
    store: TableStore,
    report_date: _dt.date,
    periods: Selection = ALL,
    professionals: Selection = ALL,
) -> Report | None:
    """The report over the stored tables; ``None`` when no hours are stored yet."""
    hours = store.read(S.HOURS_TABLE)
    if hours is None:
        return None
    return report_tables(valid_periods(hours), store.read(S.PLAN_TABLE), report_date, periods, professionals)
