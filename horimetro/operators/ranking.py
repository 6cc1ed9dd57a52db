"""Positions in a total order, and the ordered views built on them.

A global ``row_number()`` window moves every row into one task, so positions
are computed the distributed way whatever the input's size: rows are range
partitioned and sorted by the order, each row's index inside its partition
comes from ``monotonically_increasing_id``, and each partition's starting
offset is the number of rows in the partitions before it.  The tagged rows
are written once to the shared folder (they are aggregates, far smaller than
the fact rows), so the offsets and the final join read stored values: the
upstream is not recomputed and the positions cannot change between the two
reads.  The order must be total, which every caller guarantees by ending it
with a unique key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.functions import period_order_key, round1
from horimetro.sources.store import stage

_PID = "__part"
_ROW = "__row"
_OFFSET = "__offset"
_COUNT = "__count"
_FIRST = "__first"


def _sort_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "posicao",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``int`` position of each row in ``order``, optionally per group.

    ``order`` must be a total order (end it with a unique key).  Rows are
    range partitioned and written to the shared folder once (see the module
    notes); positions per group are the global position in
    ``(partition_by, order)`` minus the group's first position.  Groups must be
    few, such as the sections of a report: their first positions are broadcast.
    """
    spark = df.sparkSession
    keys = [F.col(c) for c in partition_by] + _sort_columns(order)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    stored = stage(tagged, "positions")
    counts = stored.groupBy(_PID).agg(F.count(F.lit(1)).alias(_COUNT))
    # One row per partition: this window runs over at most `parts` rows.
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum(_COUNT).over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    out = stored.join(F.broadcast(offsets), _PID).withColumn(name, F.col(_OFFSET) + F.col(_ROW) + F.lit(1))
    if partition_by:
        firsts = out.groupBy(*partition_by).agg(F.min(name).alias(_FIRST))
        out = out.join(F.broadcast(firsts), list(partition_by)).withColumn(name, F.col(name) - F.col(_FIRST) + F.lit(1))
    return out.withColumn(name, F.col(name).cast("int")).drop(_PID, _ROW, _OFFSET, _FIRST)


def with_period_positions(periods: DataFrame, name: str = "ordem") -> DataFrame:
    """Add the calendar position of each row of a table with one row per valid period label.

    Two digits, a slash and four digits make at most a million labels, so one
    window can number them.
    """
    window = Window.orderBy(period_order_key(S.MES_ANO), F.col(S.MES_ANO))
    return periods.withColumn(name, F.row_number().over(window))


def order_periods(valid: DataFrame) -> DataFrame:
    """Distinct valid period labels with their calendar position ``ordem``."""
    labels = valid.select(S.MES_ANO).distinct()
    return with_period_positions(labels).select(S.MES_ANO, "ordem")


def order_by_hours(breakdown: DataFrame, key: str, hours: str = "horas") -> DataFrame:
    """A breakdown ranked by hours, largest first, ties by key in code-point order."""
    return with_positions(breakdown, [F.col(hours).desc(), F.col(key).asc()])


def order_by_stack_total(stacked: DataFrame) -> DataFrame:
    """Comparison labels ranked by spent plus remaining hours, largest first.

    Repeated plan lines share one label, so totals are summed per label
    before ranking.
    """
    totals = stacked.groupBy("rotulo").agg(round1(F.sum("horas")).alias("total"))
    return with_positions(totals, [F.col("total").desc(), F.col("rotulo").asc_nulls_first()]).select(
        "rotulo", "total", "posicao"
    )


def preview(table: DataFrame, rows: int = 10) -> DataFrame:
    """The ``rows`` smallest rows of an upload, all columns as they are, with ``posicao``.

    Ordering by every column (nulls first) makes the sample repeatable; Spark
    plans it as a top-k (``TakeOrderedAndProject``), so no task holds more
    than ``rows`` rows, and the position window runs over those few rows.
    """
    order = [F.col(c).asc_nulls_first() for c in table.columns]
    top = table.orderBy(*order).limit(rows)
    return top.withColumn("posicao", F.row_number().over(Window.orderBy(*order)))
