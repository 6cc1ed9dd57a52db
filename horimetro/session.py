"""Spark settings that suit these jobs, sized from the input.

Nothing here is required: every job runs with the session it is given.  The
helpers only set what a cluster operator would set for this workload, so
partitions fit in executor memory at any scale and skewed keys get split.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per input split.
PARTITION_BYTES = 128 * 1024 * 1024

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
}


# Running totals keep one state row per key for as long as the stream runs;
# RocksDB keeps that state on local disk instead of the executor heap, and
# changelog checkpointing uploads only what changed in each batch.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def tune_streaming(spark: SparkSession) -> None:
    """Apply the state-store settings for the streaming jobs; call it before starting them."""
    for key, value in STREAMING_SETTINGS.items():
        spark.conf.set(key, value)


def shuffle_partitions_for(input_bytes: int, cores: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Shuffle partitions for an input of ``input_bytes``: about one per ``partition_bytes``,
    never fewer than twice the cores, so every core has work and no partition outgrows memory."""
    return max(2 * cores, -(-int(input_bytes) // partition_bytes))


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under ``paths``, read from the file system listing only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        total += path.getFileSystem(conf).getContentSummary(path).getLength()
    return total


def tune(spark: SparkSession, *paths: str) -> int:
    """Apply the adaptive settings and size shuffle partitions from the inputs; returns the count.

    Adaptive execution then coalesces small partitions, splits skewed ones in
    joins and turns shuffle joins into broadcasts once a side has been
    measured small.
    """
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    cores = spark.sparkContext.defaultParallelism
    parts = shuffle_partitions_for(input_bytes(spark, *paths) if paths else 0, cores)
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    return parts
