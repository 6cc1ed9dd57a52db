"""Professional-by-client matrix and chart-ready long tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.functions import round1
from horimetro.operators.allocation import comparison_label
from horimetro.operators.ranking import with_positions

# Spark's own ceiling on pivot columns, used when the session does not set
# spark.sql.pivotMaxValues.
MAX_PIVOT_COLUMNS = 10_000


def pivot_matrix(pairs: DataFrame, max_columns: int | None = None) -> DataFrame:
    """One row per professional, one column per client, missing pairs as 0.0.

    ``pairs`` is the per-pair breakdown (one row per professional and
    client).  The client list is computed by Spark and only that list, not
    the data, reaches the driver to name the columns; beyond ``max_columns``
    clients (by default the session's ``spark.sql.pivotMaxValues``) a wide
    table is not a sensible shape and the long per-pair table should be used
    instead, so the call fails rather than truncating.

    Spark resolves column names without regard to case, so clients that
    differ only in case would clash as pivot columns.  The pivot therefore
    runs on each client's position in the sorted list (a name table of at
    most ``max_columns`` rows, broadcast), and the columns get the client
    names only at the end, by position.
    """
    spark = pairs.sparkSession
    if max_columns is None:
        max_columns = int(spark.conf.get("spark.sql.pivotMaxValues", str(MAX_PIVOT_COLUMNS)))
    clients = (
        pairs.select(S.CLIENTE_CONCATENADO)
        .where(F.col(S.CLIENTE_CONCATENADO).isNotNull())
        .distinct()
        .orderBy(S.CLIENTE_CONCATENADO)
        .limit(max_columns + 1)
    )
    names = [r[0] for r in clients.collect()]
    if len(names) > max_columns:
        raise ValueError(
            f"more than {max_columns} clients; use the long per-pair table instead of a matrix"
        )
    if not names:
        return pairs.where(F.col(S.PROFISSIONAL).isNotNull()).select(S.PROFISSIONAL).distinct()
    index = spark.createDataFrame(list(enumerate(names)), f"__idx int, {S.CLIENTE_CONCATENADO} string")
    positions = list(range(len(names)))
    wide = (
        pairs.where(F.col(S.PROFISSIONAL).isNotNull())
        .join(F.broadcast(index), S.CLIENTE_CONCATENADO)
        .groupBy(S.PROFISSIONAL)
        .pivot("__idx", positions)
        .agg(F.first("horas"))
    )
    filled = wide.fillna(0.0, subset=[str(i) for i in positions])
    return filled.toDF(S.PROFISSIONAL, *names)


def hours_matrix(pairs: DataFrame, block: int = 100) -> DataFrame:
    """The professional-by-client matrix for any number of clients, in blocks of client columns.

    Clients are the columns, in code-point order of their names, and ``block`` of them make a
    block.  Each row holds a professional's hours with all clients of one block: ``clientes``
    and ``horas`` are equally long, and a missing pair is 0.  Blocks in which a professional
    has no pair are left out, so the result grows with the pairs, not with the whole matrix.
    ``pairs`` is the per-pair breakdown; pairs without a name are dropped.
    """
    pairs = pairs.where(F.col(S.PROFISSIONAL).isNotNull() & F.col(S.CLIENTE_CONCATENADO).isNotNull())
    columns = with_positions(pairs.select(S.CLIENTE_CONCATENADO).distinct(), [S.CLIENTE_CONCATENADO])
    placed = columns.select(
        S.CLIENTE_CONCATENADO,
        (F.floor((F.col("posicao") - 1) / block) + 1).cast("int").alias("bloco"),
        ((F.col("posicao") - 1) % block).alias("coluna"),
    )
    named = F.array_sort(F.collect_list(F.struct("coluna", S.CLIENTE_CONCATENADO)))
    blocks = placed.groupBy("bloco").agg(named[S.CLIENTE_CONCATENADO].alias("clientes"))
    cells = F.map_from_entries(F.collect_list(F.struct("coluna", "horas")))
    rows = pairs.join(placed, S.CLIENTE_CONCATENADO).groupBy(S.PROFISSIONAL, "bloco").agg(cells.alias("__cells"))
    hours = F.transform("clientes", lambda _, i: F.coalesce(F.element_at("__cells", i), F.lit(0.0)))
    return rows.join(blocks, "bloco").select(S.PROFISSIONAL, "bloco", "clientes", hours.alias("horas"))


def unpivot_positive(pairs: DataFrame) -> DataFrame:
    """Chart cells of the matrix: pairs with positive rounded hours only.

    Melting the matrix keeps only cells above zero, so the per-pair
    breakdown filtered on ``horas > 0`` gives the same cells without
    building the wide table.
    """
    return pairs.where(F.col("horas") > 0).select(
        S.PROFISSIONAL, S.CLIENTE_CONCATENADO, round1("horas").alias("horas")
    )


def unpivot_spent_remaining(dashboard_comparison: DataFrame) -> DataFrame:
    """Two rows per plan line: ``Gastas`` (spent) and ``Restantes`` (remaining), zeros kept."""
    labelled = dashboard_comparison.select(
        comparison_label().alias("rotulo"),
        round1(S.HORAS_GASTAS).alias("Gastas"),
        round1(S.HORAS_RESTANTES).alias("Restantes"),
    )
    return labelled.unpivot("rotulo", ["Gastas", "Restantes"], "status", "horas")
