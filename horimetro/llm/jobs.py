"""The text operators applied to whole tables, each returning one row per document, page or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horimetro.llm import alignment, batching, exact_search, language, minhash, neighbours, pages, repeats, sharding, similar, tokens
from horimetro.llm.vectors import usable

SHARDS = 40
VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of nearly equal bytes, with each document's size, checksum and place."""
    placed = sharding.shard_by_bytes(read_documents(spark, data_dir), SHARDS, "doc_id")
    return placed.select(
        "doc_id",
        "size",
        F.crc32(_bytes(F.col("text"))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every text and their decoded form, as digests.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``; the
    vocabulary file is read here and sent to the executors.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    both = read_documents(spark, data_dir).select("doc_id", tokens.round_trip("text", vocabulary).alias("both"))
    both = both.select("doc_id", "both.ids", F.col("both.text").alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    texts = pages.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out), "doc_id")
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_ambiguous"
    )


def batch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches over all documents."""
    return batching.batch_by_length(read_documents(spark, data_dir), "doc_id")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, found by the permutation index, for every twentieth embedding."""
    vectors = _embeddings(spark, data_dir)
    return neighbours.nearest_neighbours(vectors, vectors.where("id % 20 = 0"), 20)


def closest_quantised_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, exactly, for every twentieth embedding in steps of 1/64."""
    steps = F.when(
        usable(F.col("vector")),
        F.transform("vector", lambda x: F.floor(x.cast("double") * 64).cast("long")),
    )
    vectors = _embeddings(spark, data_dir).withColumn("vector", steps)
    return exact_search.exact_top_k(vectors, vectors.where("id % 20 = 0"), 20)


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the strings that earlier documents have."""
    docs = repeats.without_repeats(read_documents(spark, data_dir).select("doc_id", "text"), "doc_id")
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document at 75 percent of shared five-word n-grams."""
    return similar.similar_groups(read_documents(spark, data_dir), "doc_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document at 85 percent of shared five-word n-grams, and which one stays."""
    return minhash.near_duplicates(read_documents(spark, data_dir), "doc_id")


def compare_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece model line up in every document.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``; both files are
    read here and sent to the executors.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(os.path.join(folder, PIECE_MODEL), "rb") as file:
        model = file.read()
    aligned = alignment.align_tokens(read_documents(spark, data_dir), "doc_id", vocabulary, model)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
