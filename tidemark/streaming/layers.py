"""Streaming versions of the layers over the landing table.

Bronze is a projection, so it streams straight into a file sink (exactly once per row
across restarts).

Silver and the metric tables follow the latest version of each event over all history,
so they are kept by ``foreachBatch``. A micro-batch finds the stored versions of its
ids and stores the versions that win against them, and what this adds to or takes from
each minute's counters. Both tables only grow, by a partition for each micro-batch, and
a batch looks only at partitions before its own. One that is repeated after a failure
therefore finds the same and overwrites its own partition, wherever it was cut off.

No watermark is used: a row is never dropped for lateness, however old its event time,
and a minute shown earlier may change or disappear when a later version of one of its
events arrives.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import minute_of
from tidemark.operators import metrics
from tidemark.operators.dedup import latest_per_key, to_silver, version_struct
from tidemark.operators.normalize import to_bronze
from tidemark.schemas import RAW_COLUMNS, RAW_SCHEMA
from tidemark.session import exists
from tidemark.sources.tables import stream_table
from tidemark.streaming.landing import MAX_BYTES_PER_BATCH, TRIGGER_SECONDS


def raw_from_files(
    spark: SparkSession, path: str, max_bytes: int | None = MAX_BYTES_PER_BATCH, max_files: int | None = None
) -> DataFrame:
    """Landed raw rows arriving as Parquet in the file or folder ``path``, as a stream."""
    return stream_table(spark, path, RAW_SCHEMA, max_bytes, max_files)


def _trigger(writer, available_now: bool, trigger_seconds: int):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds")


def start_bronze_stream(
    raw: DataFrame,
    bronze_path: str,
    checkpoint_dir: str,
    available_now: bool = False,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Append normalized rows to the bronze table as raw rows arrive."""
    writer = (
        to_bronze(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("bronze_stream")
    )
    return _trigger(writer, available_now, trigger_seconds).start()


COUNTERS = {
    "order_paid_count": "bigint",
    "gross_revenue": "decimal(38,2)",
    "created_order_count": "bigint",
    "cancelled_order_count": "bigint",
    "page_view_count": "bigint",
    "add_to_cart_count": "bigint",
    "checkout_started_count": "bigint",
    "silver_rows": "bigint",
}
MINUTE_SCHEMA = "metric_minute timestamp_ntz, " + ", ".join(f"{name} {kind}" for name, kind in COUNTERS.items())


#: Up to this many ids are sent to every task that looks for their stored versions. More
#: would take more room than the filter that stands for them then (see BATCH_SETTINGS).
MAX_SENT_IDS = 10_000
ID_HASH = "xxhash64(event_id) as id_hash"


def known_ids(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Hashes of the ids of ``batch`` that have stored versions, with the batches which
    stored those. Of the stored versions only hashed ids are read and shuffled, and no
    task or driver holds all ids of the batch."""
    ids = batch.selectExpr(ID_HASH).hint("shuffle_hash")
    return stored.selectExpr(ID_HASH, "load_batch").join(ids, "id_hash", "left_semi")


def versions_of(stored: DataFrame, known: DataFrame) -> DataFrame:
    """The stored versions whose hashed id is in ``known``, from the partitions that hold
    any. Should another id have the same hash, its versions come along and change nothing."""
    held = known.groupBy("load_batch").count().collect()  # a row for each batch
    holding = F.col("load_batch").isin([row["load_batch"] for row in held])
    # All known ids meet the condition, but Spark derives a filter only from rows that have one.
    ids = known.where(holding).select("id_hash")
    ids = F.broadcast(ids) if sum(row["count"] for row in held) <= MAX_SENT_IDS else ids.hint("shuffle_hash")
    return stored.where(holding).selectExpr("*", ID_HASH).join(ids, "id_hash", "left_semi").drop("id_hash")


def version_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Changes of silver when rows of ``batch`` meet the stored versions: each replaced
    version with ``sign`` -1 and each new one with 1."""
    version = version_struct()
    both = stored.select(*RAW_COLUMNS, F.lit(True).alias("is_stored")).unionByName(batch.select(*RAW_COLUMNS, F.lit(False).alias("is_stored")))
    latest = both.groupBy("event_id").agg(F.max(F.when(F.col("is_stored"), version)).alias("old"), F.max(version).alias("new"))
    changed = latest.where(~F.col("old").eqNullSafe(F.col("new")))
    signed = [F.struct(F.lit(sign).alias("sign"), F.col(name).alias("row")) for sign, name in ((-1, "old"), (1, "new"))]
    changes = changed.select("event_id", F.inline(F.array(*signed))).where("row is not null")
    return changes.select("sign", "event_id", "row.*").select("sign", *RAW_COLUMNS)


def minute_changes(changes: DataFrame) -> DataFrame:
    """What signed versions add to the counters of each event-time minute."""
    kind, sign = F.col("event_type"), F.col("sign")

    def count(event_type: str) -> Column:
        return F.sum(F.when(kind == event_type, sign).otherwise(0))

    found = {
        "order_paid_count": count("order_paid"),
        "gross_revenue": F.sum(F.when(kind == "order_paid", metrics.line_revenue() * sign).otherwise(0)),
        "created_order_count": count("order_created"),
        "cancelled_order_count": count("order_cancelled"),
        "page_view_count": count("page_view"),
        "add_to_cart_count": count("add_to_cart"),
        "checkout_started_count": count("checkout_started"),
        "silver_rows": F.sum(sign),
    }
    return changes.groupBy(minute_of("event_time").alias("metric_minute")).agg(
        *[found[name].cast(kind).alias(name) for name, kind in COUNTERS.items()]
    )


#: How micro-batches run. Every task reports to the driver, so their number must not grow
#: with the batches stored before.
BATCH_SETTINGS = {
    # Cached rows get as many partitions as their size asks for, not one for each shuffle
    # partition. Every partition becomes a file that all later batches list and open, so
    # small batches would otherwise cost as much as large ones.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Stored batches are listed by a few tasks, not by a task for each of them.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    # Where ids are too many to be sent, a Bloom filter of 256 KB is made from them, however
    # many there are. It keeps most other stored versions from being shuffled. Spark makes
    # one only for joins that it would not broadcast by size.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "400000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(256 * 1024 * 8),
}


@contextmanager
def batch_settings(spark: SparkSession) -> Iterator[None]:
    """Run a micro-batch under ``BATCH_SETTINGS``, then put the session's own back."""
    own = {name: spark.conf.get(name) for name in BATCH_SETTINGS}
    try:
        for name, value in BATCH_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in own.items():
            spark.conf.set(name, value)


VERSIONS_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("load_batch", T.LongType())])


class StreamedLayers:
    """Silver and the metric tables that a layer stream keeps current under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions_path, self.minutes_path = f"{root}/silver_versions", f"{root}/minute_changes"

    def _stored(self, spark: SparkSession, epoch: int) -> DataFrame:
        """All versions that batches before ``epoch`` stored."""
        if not exists(spark, self.versions_path):
            return spark.createDataFrame([], VERSIONS_SCHEMA)
        return spark.read.schema(VERSIONS_SCHEMA).parquet(self.versions_path).where(F.col("load_batch") < epoch)

    def apply(self, raw: DataFrame, epoch: int) -> None:
        """Merge a micro-batch of raw rows into silver and the minute counters."""
        spark = raw.sparkSession  # a stream's own, apart from the session that started it
        with batch_settings(spark):
            self._merge(spark, raw, epoch)

    def _merge(self, spark: SparkSession, raw: DataFrame, epoch: int) -> None:
        kept: list[DataFrame] = []

        def keep(frame: DataFrame) -> DataFrame:
            kept.append(frame.persist())
            return frame

        try:
            batch, stored = keep(to_silver(to_bronze(raw))), self._stored(spark, epoch)
            known = keep(known_ids(stored, batch))
            changes = keep(version_changes(versions_of(stored, known), batch))
            added = changes.where("sign = 1").select(*RAW_COLUMNS)
            # The versions come last: writing to their folder drops what was cached from it.
            for rows, path in ((minute_changes(changes), self.minutes_path), (added, self.versions_path)):
                writer = rows.withColumn("load_batch", F.lit(epoch).cast("bigint")).write.mode("overwrite")
                writer.option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").parquet(path)
        finally:
            for frame in reversed(kept):
                frame.unpersist()

    def silver(self) -> DataFrame:
        """The latest version of each event."""
        return latest_per_key(self.spark.read.schema(RAW_SCHEMA).parquet(self.versions_path).select(*RAW_COLUMNS))

    def gold(self) -> dict[str, DataFrame]:
        """The three metric tables: the changes of each minute added up. Minutes whose
        events have all moved elsewhere are left out."""
        changes = self.spark.read.schema(MINUTE_SCHEMA).parquet(self.minutes_path)
        minutes = changes.groupBy("metric_minute").agg(*[F.sum(name).cast(kind).alias(name) for name, kind in COUNTERS.items()])
        return metrics.split_minute_metrics(minutes.where("silver_rows > 0"))


def start_layer_stream(
    raw: DataFrame,
    layers: StreamedLayers,
    checkpoint_dir: str,
    available_now: bool = False,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Keep silver and the per-minute metrics current from a raw stream.

    ``checkpoint_dir`` belongs to ``layers`` alone, since it numbers their batches.
    """
    writer = (
        raw.writeStream.foreachBatch(layers.apply)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("layer_stream")
    )
    return _trigger(writer, available_now, trigger_seconds).start()
