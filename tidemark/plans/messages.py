"""Batch jobs over the event topic and the outgoing events.

Landing reads every message once, types the accepted ones and quarantines
the rest with a reason; contract validation reports every break per message;
publishing turns typed events into keyed JSON messages and holds back rows
that break the contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import contract, ingest, publish
from tidemark.schemas import LANDED_WITH_IDS_SCHEMA, TOPIC_SCHEMA
from tidemark.session import use_utc, work_dir
from tidemark.sources.tables import read_outgoing, read_topic


def ingest_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's sixteen landing fields as text, with ``is_object``."""
    use_utc(spark)
    return ingest.extracted_fields(read_topic(spark, tables_dir))


def land_topic(messages: DataFrame, raw_target: str, quarantine_target: str) -> None:
    """Append accepted messages to the raw landing table and refused ones,
    with their reason, to the quarantine table.

    Landed rows keep their message coordinates (``topic_partition``,
    ``msg_offset``) next to the sixteen raw columns, so every row can be
    traced to its message; readers of the raw columns ignore them. Each
    message goes to exactly one of the two tables. Messages are classified
    once: the outcome is stored in the work folder, and both tables are
    written from there.
    """
    spark = messages.sparkSession
    stored = f"{work_dir(spark, 'classified')}/messages"
    ingest.outcomes(ingest.classify(messages)).write.parquet(stored)
    classified = spark.read.parquet(stored)
    ingest.landed_rows(classified).write.mode("append").parquet(raw_target)
    ingest.rejected_messages(classified).write.mode("append").parquet(quarantine_target)


def land_messages(spark: SparkSession, tables_dir: str, raw_target: str | None = None) -> DataFrame:
    """Land the topic as a batch; returns the typed rows landed, with their
    message coordinates.

    Accepted rows are appended to ``raw_target`` and refused ones to
    ``<raw_target>_quarantine``. Without a target both go to a fresh folder
    and the result is read back from the written table.
    """
    use_utc(spark)
    messages = read_topic(spark, tables_dir)
    if raw_target is not None:
        land_topic(messages, raw_target, f"{raw_target}_quarantine")
        return ingest.landed_rows(ingest.classify(messages))
    folder = work_dir(spark, "land-messages")
    land_topic(messages, f"{folder}/raw_events", f"{folder}/raw_events_quarantine")
    return spark.read.schema(LANDED_WITH_IDS_SCHEMA).parquet(f"{folder}/raw_events")


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused message with its first applicable reason."""
    use_utc(spark)
    return ingest.rejected_messages(ingest.classify(read_topic(spark, tables_dir)))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused messages per partition and reason, with their share."""
    use_utc(spark)
    return ingest.reject_summary(ingest.classify(read_topic(spark, tables_dir)))


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return contract.contract_violations(read_topic(spark, tables_dir))


def violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return contract.violation_summary(contract.contract_violations(read_topic(spark, tables_dir)))


def publish_messages(
    spark: SparkSession, tables_dir: str, schema_id: int = 1, schema_version: int = 1, target: str | None = None
) -> DataFrame:
    """Publish outgoing events as keyed JSON messages; returns what was written.

    Messages are appended to ``target``, and events that break the contract to
    ``<target>_quarantine`` with the rules they break. Without a target, both go to
    a fresh folder.
    """
    use_utc(spark)
    target = target or f"{work_dir(spark, 'publish')}/messages"
    events = read_outgoing(spark, tables_dir)
    messages = publish.publish_messages(events, schema_id, schema_version)
    publish.write_messages(messages, target)
    contract.publish_rejects(events).write.mode("append").parquet(f"{target}_quarantine")
    return spark.read.schema(messages.schema).parquet(target)


def append_to_topic(
    events: DataFrame, topic_path: str, topic: str = "shop_events", schema_id: int = 1, schema_version: int = 1
) -> DataFrame:
    """Publish events to the stored topic at ``topic_path``, each message at the next free
    offset of its partition; returns the messages appended.

    Equal keys share a partition, in which messages follow the ingest time of their
    events. A topic without messages gets the partition 0. Events that break the contract
    go to ``<topic_path>_quarantine``. The messages are added in one commit, so a run that
    fails before it has added none. Only one run may append at a time.
    """
    spark = events.sparkSession
    use_utc(spark)
    stored = spark.read.schema(TOPIC_SCHEMA).parquet(topic_path)
    ends = stored.groupBy("topic_partition").agg((F.max("msg_offset") + 1).alias("next")).collect()  # a row a partition
    next_offsets = {row["topic_partition"]: row["next"] for row in ends} or {0: 0}

    placed = publish.publish_messages(events, schema_id, schema_version, keep=("ingested_at",))
    placed = publish.in_topic_order(placed, sorted(next_offsets), "ingested_at")
    folder = f"{work_dir(spark, 'append-to-topic')}/messages"
    placed.write.parquet(folder)
    appended = publish.with_offsets(spark.read.schema(placed.schema).parquet(folder), next_offsets)
    contract.publish_rejects(events).write.mode("append").parquet(f"{topic_path}_quarantine")
    sent = appended.withColumns({"topic": F.lit(topic), "broker_time": F.localtimestamp()})
    sent.select(*TOPIC_SCHEMA.names).write.mode("append").parquet(topic_path)
    return appended.select("topic_partition", "msg_offset", "msg_key", "msg_value")


def publish_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return contract.publish_rejects(read_outgoing(spark, tables_dir))


def payload_snapshot(spark: SparkSession, tables_dir: str, schema_id: int = 1, schema_version: int = 1) -> DataFrame:
    use_utc(spark)
    return publish.payload_snapshot(read_outgoing(spark, tables_dir), schema_id, schema_version)
