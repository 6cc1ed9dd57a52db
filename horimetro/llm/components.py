"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horimetro.sources.store import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``id`` and ``component``, the smallest id it reaches.

    ``links`` has whole-number columns ``a`` and ``b``.  In turn, every node's larger
    neighbours are linked to its smallest one, then its smaller ones are; after a
    few rounds every node is linked to its component's smallest and nothing changes.
    Each round is written to the shared folder, so lost executors cost one round.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, state = stage(ends.distinct(), "components"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select("v", "m").union(least.select("u", "m"))
        edges = stage(smaller.toDF("u", "v").distinct(), "components")
