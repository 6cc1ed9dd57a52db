"""Positions computed over several tasks are those of one global order."""

from pyspark.sql import functions as F

from horimetro.operators import ranking as R


def test_distributed_positions_match_a_global_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 37).cast("double").alias("h"), F.format_string("k%05d", "id").alias("k")
    )
    ranked = R.with_positions(df, [F.col("h").desc(), F.col("k").asc()]).toPandas()
    expected = ranked.sort_values(["h", "k"], ascending=[False, True]).reset_index(drop=True)
    assert list(expected["posicao"]) == list(range(1, 5001))
    grouped = R.with_positions(df.withColumn("g", F.substring("k", -1, 1)), ["k"], partition_by=["g"]).toPandas()
    for _, part in grouped.groupby("g"):
        assert list(part.sort_values("k")["posicao"]) == list(range(1, len(part) + 1))
