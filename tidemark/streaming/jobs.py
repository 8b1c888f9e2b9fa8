"""Streaming jobs over a tables folder, run until the input is drained.

Each job reads its input table as a stream (``availableNow``), writes into
a fresh folder under the shared checkpoint folder, and returns the table it
maintains once the stream has stopped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import metrics, quality
from tidemark.plans.messages import publish_messages
from tidemark.plans.refresh import GOLD_TABLES, refresh_all
from tidemark.schemas import RAW_SCHEMA
from tidemark.session import use_utc, work_dir
from tidemark.sources.tables import read_topic, table_path
from tidemark.streaming import landing
from tidemark.streaming.layers import StreamedLayers, raw_from_files, start_bronze_stream, start_layer_stream


def _drain_topic(spark: SparkSession, topic_path: str):
    use_utc(spark)
    folder = work_dir(spark, "topic-load")
    raw_path, quarantine_path = f"{folder}/raw_events", f"{folder}/raw_events_quarantine"
    messages = landing.topic_from_files(spark, topic_path)
    load = landing.start_topic_load(messages, raw_path, quarantine_path, f"{folder}/_checkpoint", available_now=True)
    load.wait()
    return load, raw_path, quarantine_path


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw landing table after the topic has been loaded as a stream."""
    _, raw_path, _ = _drain_topic(spark, table_path(tables_dir, "topic_messages"))
    return landing.read_landed(spark, raw_path)


def stream_load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed and refused, batches committed and messages waiting."""
    _, raw_path, _ = _drain_topic(spark, table_path(tables_dir, "topic_messages"))
    return landing.load_stats(spark, raw_path, read_topic(spark, tables_dir))


def stream_batch_log(spark: SparkSession, tables_dir: str, max_rows: int = landing.MAX_MESSAGES_PER_BATCH) -> DataFrame:
    """Load the topic in micro-batches of at most ``max_rows`` messages; returns what
    each took from each partition."""
    use_utc(spark)
    folder = work_dir(spark, "limited-load")
    paths = f"{folder}/raw_events", f"{folder}/raw_events_quarantine"
    landing.start_limited_load(read_topic(spark, tables_dir), *paths, f"{folder}/_checkpoint", max_rows).wait()
    counts = ("topic_partition", "first_offset", "last_offset", "loaded_rows", "rejected_rows")
    return landing.read_batch_log(spark, paths[0]).select(F.col("load_batch").alias("batch_no"), *counts)


def scheduled_load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the topic in hourly runs, each continuing the one before; returns what every
    run took from each partition.

    A run loads all messages that arrived before its full hour. There is one for each
    hour in which messages arrived, and a last one an hour later, which finds nothing.
    """
    use_utc(spark)
    topic = read_topic(spark, tables_dir)
    folder = work_dir(spark, "hourly-loads")
    paths = f"{folder}/raw_events", f"{folder}/raw_events_quarantine"
    hour = F.date_trunc("hour", F.col("broker_time")).cast("timestamp_ntz") + F.expr("interval 1 hour")
    times = sorted(row[0] for row in topic.select(hour).distinct().collect())  # a row an hour
    runs, batches = [], 0
    for time in [*times, *(last + timedelta(hours=1) for last in times[-1:])]:
        arrived = topic.where(F.col("broker_time") < F.lit(time).cast("timestamp_ntz"))
        landing.start_limited_load(arrived, *paths, f"{folder}/_checkpoint").wait()
        log = landing.read_batch_log(spark, paths[0])
        after = log.agg(F.max("load_batch")).first()[0] + 1
        runs.append((time, batches, after))
        batches = after
    runs = spark.createDataFrame(runs, "run_time timestamp_ntz, first_batch bigint, next_batch bigint")
    of_run = (F.col("load_batch") >= F.col("first_batch")) & (F.col("load_batch") < F.col("next_batch"))
    every = topic.select("topic_partition").distinct().join(F.broadcast(runs)).join(log, "topic_partition", "left")
    so_far = F.col("load_batch") < F.col("next_batch")

    def total(condition, value):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint")

    return every.groupBy("run_time", "topic_partition").agg(
        total(of_run, F.col("loaded_rows")).alias("loaded_rows"),
        total(of_run, F.col("rejected_rows")).alias("rejected_rows"),
        total(so_far, F.col("loaded_rows") + F.col("rejected_rows")).alias("total_rows"),
        F.max(F.when(so_far, F.col("last_offset"))).alias("last_offset"),
    )


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the topic, then mend its quarantined messages and load those too; returns
    what became of each."""
    _, *paths = _drain_topic(spark, table_path(tables_dir, "topic_messages"))
    return landing.replay_quarantine(read_topic(spark, tables_dir), *paths)


def publish_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the outgoing events to a new topic and load it; returns the raw table."""
    topic = f"{work_dir(spark, 'publish-to-raw')}/messages"
    publish_messages(spark, tables_dir, target=topic)
    _, raw_path, _ = _drain_topic(spark, topic)
    return landing.read_landed(spark, raw_path)


def topic_to_dashboard(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the topic, refresh all layers from it and return the metrics by minute.

    The column checks and the freshness of the raw table are stored as tables in
    the warehouse's ``reports`` folder; a failed check removes no rows. The warehouse
    is ``warehouse_root``, by default a fresh folder, and its layers are then found in
    the namespaces ``dwh`` and ``analytics``.
    """
    _, raw_path, _ = _drain_topic(spark, table_path(tables_dir, "topic_messages"))
    raw = landing.read_landed(spark, raw_path)
    root = warehouse_root or work_dir(spark, "dashboard")
    refresh_all(spark, raw, root)
    events = [spark.read.table(f"dwh.{name}") for name in ("bronze_events", "silver_events")]
    quality.quality_report(*events).write.mode("overwrite").parquet(f"{root}/reports/column_checks")
    quality.source_freshness(raw).write.mode("overwrite").parquet(f"{root}/reports/source_freshness")
    return metrics.dashboard({name: spark.read.table(f"analytics.{name}") for name in GOLD_TABLES})


def streaming_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze maintained from the landing table read as a stream."""
    use_utc(spark)
    folder = work_dir(spark, "bronze-stream")
    raw = raw_from_files(spark, table_path(tables_dir, "raw_shop_events"))
    start_bronze_stream(raw, f"{folder}/bronze_events", f"{folder}/_checkpoint", available_now=True).awaitTermination()
    return spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/bronze_events")


def _drain_layers(spark: SparkSession, tables_dir: str) -> StreamedLayers:
    use_utc(spark)
    folder = work_dir(spark, "layer-stream")
    layers = StreamedLayers(spark, folder)
    raw = raw_from_files(spark, table_path(tables_dir, "raw_shop_events"))
    start_layer_stream(raw, layers, f"{folder}/_checkpoint", available_now=True).awaitTermination()
    return layers


def streaming_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drain_layers(spark, tables_dir).silver()


def stream_late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per minute kept current from the landing stream."""
    return _drain_layers(spark, tables_dir).gold()["gold_revenue_per_minute"]


def streaming_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drain_layers(spark, tables_dir).gold()["gold_order_cancellation_rate"]


def streaming_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drain_layers(spark, tables_dir).gold()["gold_conversion_funnel"]
