"""The operators applied to a folder of tables, each with its production parameters.

Every function takes the session and the folder that holds one ``<name>.parquet`` per table. The folder
with the vocabulary files comes from the environment variable TOKENIZER_DIR unless it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import (
    byte_bpe,
    language_id,
    pivot_index,
    quality_rules,
    sharding,
    simhash,
    source_mix,
    token_counts,
    url_filter,
)

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
SHARD_BYTES = 16 * 1024 * 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return byte_bpe.encoding_digests(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    return quality_rules.document_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 4,096 tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, radius=4)


def mixed_source_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix at target weights takes of every document."""
    return source_mix.mixed_sizes(table(spark, tables_dir, "documents"))


def filtered_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is accepted, by host and path rules or else by the character models."""
    return url_filter.filter_urls(table(spark, tables_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links of every embedding at a cosine of 0.95 or more, and the group they join it to."""
    return pivot_index.near_vectors(table(spark, tables_dir, "embeddings"), least_cosine=0.95)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document; no shard has more than 16 MiB of text unless one document has."""
    return sharding.assign_shards(table(spark, tables_dir, "documents"), limit=SHARD_BYTES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; ``held_out`` marks the others.

    A document without id counts as neither: nothing is learned from it.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    filters = language_id.fit_filters(docs.where(~held_out))
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return language_id.predict_languages(docs, filters).drop("text")
