"""From raw documents to training batches: language, near duplicates, repeated passages, batches.

Every stage takes ``(spark, docs, data_dir)`` and returns a table that is written as
Parquet and read again as the next stage's documents, so a lost executor costs at most
the stage that is running.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horimetro.llm import batching, language, repeats, similar
from horimetro.sources.store import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and fill in languages that are missing."""
    found = language.identify(docs, language.train(docs, "doc_id"))
    known = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near duplicates, keep the document with the smallest id."""
    groups = similar.similar_groups(docs, "doc_id")
    copies = stage(groups.where("doc_id <> component_id").select("doc_id"), "similar-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut what earlier documents already say; documents of which nothing is left go."""
    cut = repeats.without_repeats(docs, "doc_id", as_text=True).withColumn(
        "text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    )
    left = cut.where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def batch_by_length(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Batches of sequences of similar length."""
    return batching.batch_by_length(docs, "doc_id")


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("batches", batch_by_length),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
