"""From raw documents to token ids in five stages.

Each stage is a function of (spark, docs, tables_dir) and returns the documents it keeps, with the columns
of ``documents``; the last returns token ids. ``run`` writes every stage's result as Parquet under the
session's shared folder and reads it again, so a lost executor never costs more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.byte_bpe import encode_documents
from driftwood.llm.line_dedup import without_repeated_lines
from driftwood.llm.quality_rules import keep_good_documents
from driftwood.llm.queries import table, vocabulary
from driftwood.llm.simhash import keep_one_per_group
from driftwood.llm.source_mix import mixed_documents
from driftwood.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the fixed limits or the learned rules reject."""
    return keep_good_documents(docs, table(spark, tables_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out lines that occur earlier; documents that have nothing else go."""
    cut = without_repeated_lines(docs)
    cut = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("removed_lines")
    return cut.withColumn("n_chars", F.length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_per_group(docs, shingle_words=4, radius=4)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target sizes."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", quality),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, folder = table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
