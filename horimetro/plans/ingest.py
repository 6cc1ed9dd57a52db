"""Load jobs: refresh the stored hours and replace the stored plan.

Each job checks its input before writing (required columns, at least one
row), so a rejected load leaves the earlier stored table in place.  Cleaning
and coercion are narrow column expressions, so the write is a single
shuffle-free scan-and-write stage.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.functions import is_valid_period, round1
from horimetro.operators.aggregates import hours_cube
from horimetro.operators.allocation import coerce_allocation_columns
from horimetro.operators.cleaning import clean_hours, valid_periods
from horimetro.sources.store import TableStore, new_run_folder, stage
from horimetro.sources.uploads import (
    UnreadableFile,
    coerce_upload,
    latest_upload,
    parse_uploads,
    read_plan_csv,
    upload_problems,
)

log = logging.getLogger(__name__)


def refresh_hours(
    store: TableStore,
    raw: DataFrame,
    clock: _dt.datetime | str,
    partition_by_period: bool = False,
    observation: Observation | None = None,
    cluster: bool = False,
) -> DataFrame:
    """Clean the worksheet time entries, replace the stored hours and stamp the refresh.

    Every input row is kept (repeats and malformed periods included); reports
    hide the malformed ones when they read.  The stamp is written only after
    the hours table.  ``partition_by_period`` lays the table out by period
    label so that period selections prune whole folders.  ``cluster`` keeps the entries
    of a client, and of a professional there, together, so that selecting a few of them
    reads a small part of the table; the load then takes a shuffle.  An
    ``observation`` collects ``carregadas`` (rows stored) and ``validas``
    (rows passing the period check) while the table is written, without a
    second pass over the data.
    """
    cleaned = clean_hours(raw)
    if observation is not None:
        cleaned = cleaned.observe(
            observation,
            F.count(F.lit(1)).alias("carregadas"),
            F.count_if(is_valid_period(S.MES_ANO)).alias("validas"),
        )
    if raw.isEmpty():
        raise S.EmptyInputError("no time entries to store; the stored hours were kept")
    store.overwrite(
        cleaned,
        S.HOURS_TABLE,
        required=S.HOURS_REQUIRED,
        allow_empty=True,
        partition_by=(S.MES_ANO,) if partition_by_period else (),
        since=_moment(clock),
        cluster_by=(S.CLIENTE_CONCATENADO, S.PROFISSIONAL) if cluster else (),
    )
    store.stamp_refresh(clock)
    return store.read(S.HOURS_TABLE)


def _moment(clock: _dt.datetime | str) -> str:
    return clock.strftime("%Y-%m-%d %H:%M:%S") if isinstance(clock, _dt.datetime) else clock[:19]


# Property of a stored hours version that names the folder with its months' digests.
MONTHS = "horimetro.meses"


def month_digests(cleaned: DataFrame) -> DataFrame:
    """Per ``mes_ano``: entries ``registros`` and a digest of them that ignores their order.

    The digest adds up two hashes of every entry, so a repeated entry counts as often as it
    occurs.  Nulls are hashed by their place, as Spark's hash would skip them.
    """
    cells = [F.col(c) for c in cleaned.columns]
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in cells])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *cells).cast("decimal(20,0)")) for seed in (1, 2)]
    digest = F.concat_ws(" ", *[s.cast("string") for s in sums])
    return cleaned.groupBy(S.MES_ANO).agg(F.count(F.lit(1)).alias("registros"), digest.alias("resumo"))


def refresh_changed_months(store: TableStore, raw: DataFrame, clock: _dt.datetime | str) -> DataFrame:
    """Refresh the stored hours, rewriting only the months whose entries changed.

    The table then equals that of :func:`refresh_hours`.  A month counts as changed if any
    column of its entries differs from the last load, or how often an entry is repeated; their
    order doesn't matter.  Months that left the worksheet leave the table.  Returns per
    ``mes_ano`` the entries before and after and whether it was rewritten (``alterado``).
    An empty worksheet raises an error and leaves everything as it was.
    """
    if raw.isEmpty():
        raise S.EmptyInputError("no time entries to store; the stored hours were kept")
    cleaned = clean_hours(raw)
    stored = store.read(S.HOURS_TABLE)
    folder = None if stored is None else store.properties(store.version(S.HOURS_TABLE)).get(MONTHS)
    if folder:
        before = store.spark.read.parquet(folder)
    else:  # never stored by months: all of it is written, but the comparison still holds
        before = month_digests(stored if stored is not None else cleaned.limit(0)).withColumn("pasta", F.lit(None).cast("string"))
    after = month_digests(cleaned).select(S.MES_ANO, F.col("registros").alias("depois"), F.col("resumo").alias("novo"))
    months = stage(
        before.join(after, S.MES_ANO, "full").select(
            S.MES_ANO,
            F.coalesce("registros", F.lit(0)).cast("long").alias("registros_antes"),
            F.coalesce("depois", F.lit(0)).cast("long").alias("registros_depois"),
            (~F.col("resumo").eqNullSafe(F.col("novo"))).alias("alterado"),
            F.col("novo").alias("resumo"),
            "pasta",
        ),
        "changed-months",
    )
    # One row per month label, as many as the table has parts in the catalog.
    present = months.where("registros_depois > 0").collect()
    kept = {r[S.MES_ANO]: r["pasta"] for r in present if not r["alterado"] and r["pasta"]}
    if len(kept) < len(present) or not months.where("registros_depois = 0").isEmpty():
        digests = new_run_folder(store.spark, "months")
        places = store.overwrite_parts(
            cleaned, S.HOURS_TABLE, S.MES_ANO, [r[S.MES_ANO] for r in present if r[S.MES_ANO] not in kept], kept,
            since=_moment(clock), properties={MONTHS: digests},
            before_switch=lambda places: store.spark.createDataFrame(
                [(r[S.MES_ANO], r["registros_depois"], r["resumo"], places[r[S.MES_ANO]]) for r in present],
                f"{S.MES_ANO} string, registros long, resumo string, pasta string",
            ).coalesce(1).write.parquet(digests),
        )
        log.info("%d of %d months rewritten", len(places) - len(kept), len(places))
    store.stamp_refresh(clock)
    return months.select(S.MES_ANO, "registros_antes", "registros_depois", "alterado")


CUBE_KEYS = [S.PROFISSIONAL, S.CLIENTE_CONCATENADO, S.AREA, S.MES_ANO]


def add_to_cube(store: TableStore, cleaned: DataFrame, replace: bool = False) -> DataFrame:
    """Add newly loaded entries to the stored summary of hours, without reading earlier ones.

    The summary has one row per professional, client, area and month, with the number of
    entries (``registros``) and their hours.  Entries with a malformed month are left out, as
    in every report.  ``replace`` starts anew, as after a full refresh.  How the entries are
    split into loads doesn't change the result; loading the same entries twice counts them twice.
    """
    new = hours_cube(valid_periods(cleaned), CUBE_KEYS)
    stored = None if replace else store.read(S.CUBE_TABLE)
    if stored is not None:
        new = stored.withColumnRenamed("horas", S.HORAS).unionByName(new)
    # Each entry has one decimal, so rounding removes only the noise of adding floats.
    total = new.groupBy(*CUBE_KEYS).agg(F.sum("registros").alias("registros"), round1(F.sum(S.HORAS)).alias("horas"))
    store.overwrite(total, S.CUBE_TABLE, allow_empty=True)
    return store.read(S.CUBE_TABLE)


def load_allocation(store: TableStore, cells: DataFrame) -> DataFrame:
    """Coerce the staffing-plan cells to numbers and replace the stored plan.

    The plan must carry ``profissional``, ``cliente``, ``mes_atual`` and
    ``horas_mes``; otherwise the job fails and the old plan stays.  A plan
    with the right header and no lines is stored as an empty plan.  Plan
    loads write no refresh stamp.
    """
    S.require_columns(cells, S.PLAN_REQUIRED, "staffing plan")
    store.overwrite(coerce_allocation_columns(cells), S.PLAN_TABLE, required=S.PLAN_REQUIRED, allow_empty=True)
    return store.read(S.PLAN_TABLE)


class RejectedUpload(ValueError):
    """The uploaded plan file cannot be used; the stored plan was kept."""


def parse_latest_upload(lines: DataFrame) -> DataFrame:
    """Coerced plan rows of the latest upload; raises :class:`RejectedUpload` when it is unusable.

    Known numeric columns the file does not have stay null; present ones are
    coerced like a stored plan.
    """
    latest = latest_upload(lines)
    problems = upload_problems(latest, required=S.PLAN_REQUIRED).collect()
    if problems:
        reasons = "; ".join(f"arquivo {r['arquivo_id']}: {r['motivo']}" for r in problems)
        raise RejectedUpload(reasons)
    none = latest.sparkSession.createDataFrame([], "arquivo_id long")
    parsed = parse_uploads(latest, keep_header=True, problems=none).drop("arquivo_id", "linha")
    return coerce_upload(parsed)


def load_allocation_upload(store: TableStore, lines: DataFrame) -> DataFrame:
    """Parse the latest uploaded plan file, coerce it and replace the stored plan.

    A rejected file (a line wider than its header, or a header lacking a
    required column) is reported in the log and changes nothing; the result
    is then empty.
    """
    try:
        plan = parse_latest_upload(lines)
    except RejectedUpload as err:
        log.warning("plan upload rejected: %s", err)
        return store.spark.createDataFrame([], coerce_allocation_columns_schema())
    store.overwrite(plan, S.PLAN_TABLE, required=S.PLAN_REQUIRED, allow_empty=True)
    return store.read(S.PLAN_TABLE)


def load_allocation_file(store: TableStore, path: str) -> DataFrame:
    """Read a plan CSV file (delimiter guessed from its first line), coerce it and replace the stored plan.

    The file is checked completely before anything is stored: a line with
    more cells than the header, or a header lacking a required column,
    raises :class:`RejectedUpload` and the old plan stays.
    """
    try:
        cells = read_plan_csv(store.spark, path)
        S.require_columns(cells, S.PLAN_REQUIRED, "plan file")
    except (S.MissingColumnsError, UnreadableFile) as err:
        raise RejectedUpload(str(err)) from err
    return load_allocation(store, cells)


def coerce_allocation_columns_schema() -> str:
    return (
        "profissional string, cliente string, mes_anterior double, mes_atual double, "
        "proximo_mes double, horas_totais double, horas_mes double, observacao string"
    )
