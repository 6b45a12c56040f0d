"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept and decides on all of
them. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistream.llm import bpe_stream, near_duplicates, phrase_index, quality, substring_dedup, tables
from epistream.llm.queries import documents, tokenizer_path


#: The columns that stages know. Others are passed on as they are.
DOCUMENT = ["doc_id", "source", "lang", "n_chars", "text"]


def _aside(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` in the columns of ``docs``, none of which its own results can replace."""
    names = {name: name if name in DOCUMENT else f"passed on {place}" for place, name in enumerate(docs.columns)}
    return work(docs.withColumnsRenamed(names)).select(*(F.col(f"`{now}`").alias(name) for name, now in names.items()))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or are odd by their statistics."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return _aside(docs, lambda rows: quality.judged(rows, labels).where("kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def substring_dedup_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of fifty words that an earlier document holds; emptied documents go."""
    def cut(rows: DataFrame) -> DataFrame:
        left = substring_dedup.without_repeats(rows).where("n_words > n_removed or n_removed = 0")
        return left.withColumn("n_chars", F.when(
            F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))

    return _aside(docs, cut)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of the benchmark."""
    return phrase_index.without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe_stream.encoded(docs, tokenizer_path("word_bpe_49k.json")).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("substring removal", substring_dedup_stage),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
