"""Named queries over the corpus tables: each takes a session and a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistream.llm import (
    bpe_stream, collocations, licences, near_duplicates, phrase_index, quality, sharding, substring_dedup,
    token_counts, token_files, vector_search)
from epistream.session import fresh_folder


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when passages of earlier documents are cut."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return substring_dedup.without_repeats(docs, window=50).select(
        "doc_id", "n_words", "n_removed", substring_dedup.kept_words_digest().alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    path = tokenizer_path("word_bpe_49k.json")
    docs = documents(spark, tables_dir).select("doc_id", "text")
    ids = bpe_stream.encoded(docs, path).drop("text")
    return bpe_stream.decoded(ids, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def token_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token blocks and read back where each one lies."""
    folder = fresh_folder(spark, "token-blocks")
    token_files.write_token_blocks(documents(spark, tables_dir), folder,
                                   tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_blocks(spark, folder, with_ids=False)


def token_limits(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of ``limit``."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return token_counts.with_token_count(docs, tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and of which items."""
    index = phrase_index.build_index(documents(spark, tables_dir))
    found = phrase_index.search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), width=10)
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def stable_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, and its shard if one more were added."""
    placed = sharding.sharded(documents(spark, tables_dir), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is worth keeping."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.judged(documents(spark, tables_dir).select("doc_id", "text"), labels).drop("text")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates, named by its smallest member."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence sentences and licences that each document states."""
    return licences.with_licences(documents(spark, tables_dir).select("doc_id", "text")).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return vector_search.best_matches(vectors.where("vec_id % 100 = 0"), vectors)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language in the documents."""
    return collocations.collocations(documents(spark, tables_dir))
