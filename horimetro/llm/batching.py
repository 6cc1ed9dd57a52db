"""Training batches with little padding: length buckets chosen by dynamic programming.

Every sequence is padded to the upper boundary of its bucket.  The boundaries come
from the histogram of all lengths and make the total padding as small as any choice
of so many boundaries can.  Within a bucket, every batch holds as many padded
sequences as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horimetro.sources.store import stage

MAX_LENGTH = 8192
BUCKETS = 16
TOKEN_BUDGET = 1 << 17


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper boundaries (at most ``buckets``) for which padding ``counts`` sequences wastes least.

    ``lengths`` ascend.  The table has one row a bucket and one column a distinct length.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths, dtype=np.int64)])
    buckets = min(buckets, n)
    # waste[j]: least padding of the first j lengths; from_[k, j]: where the last of k buckets begins.
    waste = lengths[np.maximum(np.arange(n + 1) - 1, 0)] * rows - tokens
    from_ = np.zeros((buckets, n + 1), dtype=np.int64)
    for k in range(1, buckets):
        new = waste.copy()
        for j in range(k + 1, n + 1):
            cost = waste[k:j] + lengths[j - 1] * (rows[j] - rows[k:j]) - (tokens[j] - tokens[k:j])
            best = int(cost.argmin())
            new[j], from_[k, j] = cost[best], best + k
        waste = new
    out, end = [], n
    for k in range(buckets - 1, -1, -1):
        if end:
            out.append(int(lengths[end - 1]))
            end = int(from_[k, end])
    return out[::-1]


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, gapless from 0 within each ``group``, without bringing a group into one task.

    Every task numbers its own rows; then each group's count in earlier tasks is added.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = stage(
        rows.repartition(parts, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))),
        "numbered-rows",
    )
    counts = local.groupBy(group, "_part").agg(F.count("*").alias("n"), F.min("_local").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select(group, "_part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("_shift"))
    return (
        local.join(shifts, [group, "_part"])
        .withColumn("place", F.col("_local") + F.col("_shift"))
        .drop("_part", "_local", "_shift")
    )


def batch_by_length(
    docs: DataFrame,
    id_column: str,
    text: str = "text",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """One row per sequence: its document, place in it, length, bucket and batch.

    Tokens are the UTF-8 bytes of the text, as byte-level models read them.  Texts
    longer than ``max_length`` become several sequences, so no token is lost.
    Columns: the id, ``piece`` (from 0), ``first_token``, ``n_tokens``,
    ``padded_length``, ``batch`` (gapless from 0 within each padded length) and
    ``row`` (its row in the batch).  A document without tokens has one row with
    ``n_tokens`` 0 and no batch.
    """
    if not 0 < max_length <= token_budget:
        raise ValueError("max_length must be positive and fit the token budget")
    size = F.coalesce(F.octet_length(text), F.lit(0))
    pieces = (
        docs.select(F.col(id_column), size.alias("_size"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("_size") / max_length).cast("int") - 1, F.lit(0)))))
        .withColumn("first_token", F.col("piece").cast("long") * max_length)
        .withColumn("n_tokens", F.least(F.col("_size") - F.col("first_token"), F.lit(max_length)).cast("int"))
        .drop("_size")
    )
    pieces = stage(pieces, "sequences")
    histogram = pieces.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").toPandas()  # max_length rows at most
    ends = best_boundaries(histogram["n_tokens"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), buckets)
    padded = F.lit(None).cast("int")
    for end in reversed(ends):
        padded = F.when(F.col("n_tokens") <= end, end).otherwise(padded)
    padded = F.when(F.col("n_tokens") > 0, padded)
    placed = number_rows(
        pieces.withColumn("padded_length", F.coalesce(padded, F.lit(0))), "padded_length", [id_column, "piece"]
    )
    rows = F.floor(F.lit(token_budget) / F.col("padded_length"))
    filled = F.col("padded_length") > 0
    return placed.select(
        id_column,
        "piece",
        "first_token",
        "n_tokens",
        F.when(filled, F.col("padded_length")).alias("padded_length"),
        F.when(filled, F.floor(F.col("place") / rows)).alias("batch"),
        F.when(filled, F.col("place") % rows).cast("int").alias("row"),
    )
