"""Corpus queries over a tables folder, one for each operator.

Each takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, and applies its
operator to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import benchmark_overlap as overlap
from tidemark.llm import line_quality as quality
from tidemark.llm import language_profiles, mixing, page_text, passage_quality, sharding, shingle_join, toxicity, web_archive
from tidemark.llm import token_alignment
from tidemark.llm import token_counts as tokens
from tidemark.session import work_dir


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with nearly the same word shingles."""
    return shingle_join.similar_documents(read(spark, tables, "documents"))


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents stay readable once their failing lines are removed."""
    return quality.line_quality(read(spark, tables, "documents"))


def token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts under the byte-level BPE vocabulary of 50,257 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default it is the folder
    that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return tokens.token_counts(read(spark, tables, "documents"), file.read())


def aligned_tokens(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level BPE and a SentencePiece tokenizer cut the same documents.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by
    default it is the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        files = first.read(), second.read()
    found = token_alignment.align_tokens(read(spark, tables, "documents"), *files, f"{work_dir(spark, 'alignment')}/blocks", digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return overlap.benchmark_overlap(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mixed_sizes(read(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write all documents as 16 shuffled shards and list them.

    ``path`` is a folder that doesn't exist yet, by default one in the shared
    work folder.
    """
    return sharding.shard_listing(read(spark, tables, "documents"), path or f"{work_dir(spark, 'shards')}/shards")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of each document."""
    return language_profiles.document_languages(read(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.document_toxicity(read(spark, tables, "documents"), read(spark, tables, "labels"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of each document."""
    return passage_quality.document_quality(read(spark, tables, "documents"), read(spark, tables, "labels"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Article text of each web page."""
    return page_text.page_texts(read(spark, tables, "pages"), f"{work_dir(spark, 'pages')}/blocks")


def archived_pages(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write all web pages to WARC files and list the records read back.

    ``path`` is a folder that doesn't exist yet, by default one in the shared
    work folder.
    """
    return web_archive.archive_listing(read(spark, tables, "pages"), path or f"{work_dir(spark, 'archive')}/pages")
