"""Reading the input tables of a tables folder.

A tables folder holds one Parquet table per name (``<folder>/<name>.parquet``),
for example ``raw_shop_events``, ``topic_messages``, ``outgoing_events`` and
``export_checkpoint_log``. Reads are lazy, so filters and column choices made
later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.schemas import (
    CHECKPOINT_LOG_SCHEMA,
    OUTGOING_SCHEMA,
    RAW_SCHEMA,
    TOPIC_SCHEMA,
)

# Declared schemas of the tables tidemark reads. Reading with a declared
# schema skips footer inference and fails loudly on a type change.
KNOWN_SCHEMAS = {
    "raw_shop_events": RAW_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "outgoing_events": OUTGOING_SCHEMA,
    "export_checkpoint_log": CHECKPOINT_LOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int | None = None, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a folder to which part files are added, as a stream.

    ``max_files`` bounds a micro-batch, or else ``max_bytes`` does.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # A plain path has to be a folder; a pattern that matches only the path itself can be either.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder, with its declared schema if known."""
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_shop_events")


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def read_outgoing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "outgoing_events")


def read_checkpoint_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_checkpoint_log")
