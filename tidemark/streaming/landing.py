"""Continuous load of the event topic into the raw landing table.

The topic is read as a stream from its earliest offset, in micro-batches
bounded like the warehouse's routine load: at most 10 seconds, 200,001
messages (Kafka ``maxOffsetsPerTrigger``) or 100 MiB (file
``maxBytesPerTrigger``). One ``foreachBatch`` query classifies each
micro-batch once with the batch landing's projection
(:mod:`tidemark.operators.ingest`); the classified batch is cached, and the
trigger limits bound how big that cache can get. The batch then writes
accepted rows, with their message coordinates, to the raw table and refused
ones, with their reason, to the quarantine table. Both tables are partitioned
by ``load_id``, which stands for the checkpoint, and ``load_batch``, the
micro-batch id. A batch replayed after a failure overwrites its own partition,
so with the offsets committed in the checkpoint a restart neither loses nor
repeats a message, and a load with another checkpoint leaves earlier rows alone.
Last of all the batch notes what it took from each topic partition, so that
progress reports never count the tables again.

Kafka limits a micro-batch by messages, Spark's file source only by bytes or files.
:func:`start_limited_load` keeps such a limit for any stored topic: it plans ranges of
offsets, and each micro-batch takes the next ones.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import ingest
from tidemark.schemas import LANDED_WITH_IDS_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA, TOPIC_SCHEMA
from tidemark.session import checkpoint_root, exists, work_dir
from tidemark.sources.tables import stream_table

# Micro-batch limits of the load: seconds between triggers, messages per
# batch, bytes per batch.
TRIGGER_SECONDS = 10
MAX_MESSAGES_PER_BATCH = 200001
MAX_BYTES_PER_BATCH = 100 * 1024 * 1024


def topic_from_files(
    spark: SparkSession, path: str, max_bytes: int | None = MAX_BYTES_PER_BATCH, max_files: int | None = None
) -> DataFrame:
    """Messages arriving as Parquet (one column per message field) in the file
    or folder ``path``, read as a stream."""
    return stream_table(spark, path, TOPIC_SCHEMA, max_bytes, max_files)


def topic_from_kafka(
    spark: SparkSession, brokers: str, topic: str, max_messages: int = MAX_MESSAGES_PER_BATCH
) -> DataFrame:
    """Messages of a Kafka topic from the earliest offset, in the topic
    message schema. Needs the spark-sql-kafka package on the classpath."""
    stream = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", max_messages)
        .load()
    )
    return stream.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("topic"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_time"),
    )


RANGE_SCHEMA = "topic_partition int, first_offset bigint, next_offset bigint, number bigint"
#: The ``load_id`` of raw rows that come from mended messages.
REPLAY_ID = "replay"
LOAD_FIELDS = [T.StructField("load_id", T.StringType()), T.StructField("load_batch", T.LongType())]
LANDED_SCHEMA = T.StructType(LANDED_WITH_IDS_SCHEMA.fields + LOAD_FIELDS)
QUARANTINED_SCHEMA = T.StructType(QUARANTINE_SCHEMA.fields + LOAD_FIELDS)


BATCH_LOG_SCHEMA = T.StructType(
    [T.StructField("topic_partition", T.IntegerType())]
    + [T.StructField(name, T.LongType()) for name in ("first_offset", "last_offset", "loaded_rows", "rejected_rows")]
    + LOAD_FIELDS
)


def read_landed(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw landing table written by a topic load (its 16 columns)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(raw_path).select(*RAW_SCHEMA.names)


def read_quarantined(spark: SparkSession, quarantine_path: str, raw_path: str | None = None) -> DataFrame:
    """The quarantine table; given the raw table too, without the messages that
    :func:`replay_quarantine` has loaded into it."""
    refused = spark.read.schema(QUARANTINED_SCHEMA).parquet(quarantine_path).select(*QUARANTINE_SCHEMA.names)
    if raw_path is None:
        return refused
    landed = spark.read.schema(LANDED_SCHEMA).parquet(raw_path)
    return refused.join(landed.where(F.col("load_id") == REPLAY_ID).select(*ingest.MESSAGE_ID), ingest.MESSAGE_ID, "left_anti")


@dataclass
class TopicLoad:
    """A running topic load."""

    query: StreamingQuery
    raw_path: str

    def wait(self) -> None:
        """Block until the load ends (an ``available_now`` run drains the
        topic and stops)."""
        self.query.awaitTermination()

    def stop(self) -> None:
        self.query.stop()

    def committed_batches(self) -> int:
        progress = self.query.lastProgress
        return 0 if progress is None else int(progress["batchId"]) + 1


def land_batch(batch: DataFrame, epoch: int, raw_path: str, quarantine_path: str, load_id: str) -> None:
    """Classify one micro-batch once and write both outcomes, and then a note of
    what was taken, into the batch's own partition of this load (replacing it on a
    replay)."""
    classified = ingest.outcomes(ingest.classify(batch)).persist()
    taken = classified.groupBy("topic_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.col("reject_reason").isNull()).alias("loaded_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"),
    )
    try:
        outcomes = (
            (ingest.landed_rows(classified), raw_path),
            (ingest.rejected_messages(classified), quarantine_path),
            (taken.coalesce(1), f"{raw_path}_batches"),
        )
        for rows, path in outcomes:
            (
                rows.withColumn("load_id", F.lit(load_id))
                .withColumn("load_batch", F.lit(epoch).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("load_id", "load_batch")
                .parquet(path)
            )
    finally:
        classified.unpersist()


def start_topic_load(
    messages: DataFrame,
    raw_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = False,
    trigger_seconds: int = TRIGGER_SECONDS,
    name: str = "topic_load",
) -> TopicLoad:
    """Start the load; ``available_now`` drains what is there and stops,
    otherwise a batch runs every ``trigger_seconds``."""

    load_id = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_dir).hex

    def land(batch: DataFrame, epoch: int) -> None:
        land_batch(batch, epoch, raw_path, quarantine_path, load_id)

    writer = messages.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return TopicLoad(writer.start(), raw_path)


def plan_ranges(topic: DataFrame, path: str, max_messages: int) -> DataFrame:
    """Plan which offsets of each partition the next micro-batches take.

    Covers all messages of ``topic`` behind those planned before; the plan grows at
    ``path``. A batch takes the same share of every partition, so partitions are read
    side by side, and never more than ``max_messages``: offsets occur once in a
    partition, and the share leaves room for rounding up in each of them.
    """
    spark = topic.sparkSession
    plan = spark.read.schema(RANGE_SCHEMA)
    planned = plan.parquet(path) if exists(spark, path) else spark.createDataFrame([], RANGE_SCHEMA)
    ends = planned.groupBy("topic_partition").agg(F.max("next_offset").alias("begin"))
    waiting = topic.select("topic_partition", "msg_offset").join(ends, "topic_partition", "left")
    spans = waiting.where(F.col("begin").isNull() | (F.col("msg_offset") >= F.col("begin"))).groupBy("topic_partition").agg(
        F.min("msg_offset").alias("low"), (F.max("msg_offset") - F.min("msg_offset") + 1).alias("size")
    )
    spans = spans.checkpoint()  # a row for each partition of the topic
    partitions, size = spans.agg(F.count(F.lit(1)), F.sum("size")).first()
    if partitions:
        if max_messages <= partitions:
            raise ValueError(f"a batch needs more than {partitions} messages, one for each topic partition")
        number = planned.agg(F.max("number")).first()[0]
        first, batches = (-1 if number is None else number) + 1, -(-size // (max_messages - partitions))
        cuts = spans.select("*", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("n"))
        ranges = cuts.selectExpr(
            "topic_partition", f"low + size * n div {batches} as first_offset", f"low + size * (n + 1) div {batches} as next_offset", f"{first} + n as number"
        )
        # One file for each batch, empty ranges included: the stream takes one at a time.
        ranges.repartition("number").write.mode("append").partitionBy("number").parquet(path)
    return plan.parquet(path)


def start_limited_load(
    topic: DataFrame,
    raw_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    max_messages: int = MAX_MESSAGES_PER_BATCH,
    name: str = "limited_topic_load",
) -> TopicLoad:
    """Load what a stored topic holds, at most ``max_messages`` in each micro-batch.

    ``topic`` is an ordinary read of its messages. The load ends when it has them all;
    started again with the same ``checkpoint_dir``, it goes on where it stopped and
    takes what has arrived since. The stream itself reads the planned ranges, a file in
    each micro-batch, and micro-batch n takes range n, so a replay takes the same again.
    """
    spark = topic.sparkSession
    checkpoint_root(spark)
    load_id = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_dir).hex
    path = f"{checkpoint_dir}_ranges"
    plan = plan_ranges(topic, path, max_messages)

    def land(_: DataFrame, epoch: int) -> None:
        ranges = plan.where(F.col("number") == epoch)
        low, high = ranges.agg(F.min("first_offset"), F.max("next_offset")).first()
        near = topic.where(F.col("msg_offset").between(low, high))  # reaches the scan
        # The ranges have a row for each partition of the topic.
        batch = near.join(F.broadcast(ranges), "topic_partition").where("msg_offset >= first_offset and msg_offset < next_offset")
        # Neighbouring offsets often lie in one file, which a single task would parse alone.
        spread = batch.select(*topic.columns).repartition(spark.sparkContext.defaultParallelism, "msg_offset")
        land_batch(spread, epoch, raw_path, quarantine_path, load_id)

    ranges = spark.readStream.schema(RANGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)
    writer = ranges.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir).queryName(name)
    return TopicLoad(writer.trigger(availableNow=True).start(), raw_path)


def replay_quarantine(topic: DataFrame, raw_path: str, quarantine_path: str) -> DataFrame:
    """Mend quarantined messages and load those that are accepted then; returns what
    became of each.

    ``topic`` is an ordinary read of the topic, for the time at which messages arrived.
    A message leaves the quarantine by having its row in the raw table, so one commit
    does both: a run that is cut off can be repeated, and another run loads nothing
    anew. Kept messages stay as they were sent. One replay may run at a time.
    """
    spark = topic.sparkSession
    waiting = read_quarantined(spark, quarantine_path, raw_path).withColumnRenamed("reject_reason", "first_reason")
    arrived = topic.select(*ingest.MESSAGE_ID, "broker_time")
    classified = ingest.classify(ingest.mended(waiting.join(arrived, ingest.MESSAGE_ID, "left")))
    folder = f"{work_dir(spark, 'replay')}/messages"
    classified.select(*ingest.MESSAGE_ID, "first_reason", "reject_reason", *[f"_typed_{n}" for n in RAW_SCHEMA.names]).write.parquet(folder)
    judged = spark.read.parquet(folder)
    loaded = ingest.landed_rows(judged).withColumns({"load_id": F.lit(REPLAY_ID), "load_batch": F.lit(0).cast("bigint")})
    loaded.write.mode("append").partitionBy("load_id", "load_batch").parquet(raw_path)
    accepted = F.col("reject_reason").isNull()
    return judged.select(
        *ingest.MESSAGE_ID,
        F.col("first_reason").alias("reject_reason"),
        F.when(accepted, "loaded").otherwise("kept").alias("outcome"),
        F.col("reject_reason").alias("new_reason"),
        *[F.when(accepted, F.col(f"_typed_{name}")).alias(name) for name in ("event_id", "event_time", "ingested_at")],
    )


def read_batch_log(spark: SparkSession, raw_path: str) -> DataFrame:
    """What each micro-batch took from each topic partition."""
    return spark.read.schema(BATCH_LOG_SCHEMA).parquet(f"{raw_path}_batches")


def load_stats(spark: SparkSession, raw_path: str, topic: DataFrame) -> DataFrame:
    """Progress of all loads into a raw table: rows landed, rows refused, batches
    committed, and messages of ``topic`` (a batch read of the same source) behind the
    last offset taken from their partition. The counts are those that each batch noted."""
    log = read_batch_log(spark, raw_path)
    done = log.groupBy("topic_partition").agg(F.max("last_offset").alias("last_offset"))
    behind = topic.select("topic_partition", "msg_offset").join(done, "topic_partition", "left")
    lag = behind.agg(F.count_if(F.col("last_offset").isNull() | (F.col("msg_offset") > F.col("last_offset"))).alias("lag_messages"))
    totals = log.agg(
        F.coalesce(F.sum("loaded_rows"), F.lit(0)).alias("loaded_rows"),
        F.coalesce(F.sum("rejected_rows"), F.lit(0)).alias("rejected_rows"),
        F.count_distinct("load_id", "load_batch").alias("committed_batches"),
    )
    return totals.join(F.broadcast(lag))  # a row each
