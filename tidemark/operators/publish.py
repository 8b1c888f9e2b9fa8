"""Publishing typed events as keyed JSON messages.

Each publishable row is stamped with the schema id and version, given the
status its type implies, and serialized twice with ``to_json``: once without
``raw_payload`` to make the payload snapshot, and once with it as the message
value. Keys are written in sorted order and NULLs as JSON null, so a
consumer sees every contract field. Times are whole-second UTC with a 'Z'.
Everything stays a projection on the executors; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import format_iso_z
from tidemark.operators.contract import publishable_condition
from tidemark.schemas import STATUS_BY_TYPE

TIME_COLUMNS = ("event_time", "ingested_at")
JSON_OPTIONS = {"ignoreNullFields": "false"}


def status_of(event_type: Column) -> Column:
    """The status an event type carries (NULL for an unknown type)."""
    pairs = [F.lit(x) for kv in STATUS_BY_TYPE.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), event_type)


def stamped_fields(outgoing: DataFrame, schema_id: int = 1, schema_version: int = 1) -> dict[str, Column]:
    """The message fields of each row, without ``raw_payload``."""
    fields: dict[str, Column] = {}
    for name in outgoing.columns:
        column = F.col(name)
        fields[name] = format_iso_z(column) if name in TIME_COLUMNS else column
    fields["status"] = status_of(F.col("event_type"))
    fields["schema_id"] = F.lit(schema_id).cast("int")
    fields["schema_version"] = F.lit(schema_version).cast("int")
    return fields


def _json_object(fields: dict[str, Column]) -> Column:
    return F.to_json(F.struct(*[fields[k].alias(k) for k in sorted(fields)]), JSON_OPTIONS)


def publishable(outgoing: DataFrame) -> DataFrame:
    return outgoing.where(publishable_condition(outgoing))


def payload_snapshot(outgoing: DataFrame, schema_id: int = 1, schema_version: int = 1) -> DataFrame:
    """``raw_payload`` of each publishable row: the stamped event as compact
    sorted-key JSON, without the payload itself."""
    rows = publishable(outgoing)
    fields = stamped_fields(rows, schema_id, schema_version)
    return rows.select("event_id", "session_id", _json_object(fields).alias("raw_payload"))


def publish_messages(
    outgoing: DataFrame, schema_id: int = 1, schema_version: int = 1, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One keyed message per publishable row; reused ids are all sent. The event's
    columns named in ``keep`` stay beside the message."""
    rows = publishable(outgoing)
    fields = stamped_fields(rows, schema_id, schema_version)
    with_payload = dict(fields)
    with_payload["raw_payload"] = _json_object(fields)
    return rows.select(
        F.col("event_id").alias("msg_key"),
        _json_object(with_payload).alias("msg_value"),
        *keep,
    )


def in_topic_order(messages: DataFrame, partitions: list[int], time: str) -> DataFrame:
    """Give each message a topic partition by its key, and a ``place`` that grows with
    ``time`` within the partition.

    Messages are cut into ranges by partition and time and sorted in each, so no task
    takes a whole partition. Places have gaps, and another run may give others: store the
    rows before :func:`with_offsets` closes the gaps.
    """
    slot = F.pmod(F.xxhash64("msg_key"), F.lit(len(partitions))).cast("int")
    keyed = messages.withColumn("topic_partition", F.array(*[F.lit(p) for p in partitions])[slot])
    # The hash lets messages of one instant spread over several ranges.
    order = ["topic_partition", time, F.xxhash64("msg_key", "msg_value")]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("place", F.monotonically_increasing_id())


def with_offsets(placed: DataFrame, next_offsets: dict[int, int]) -> DataFrame:
    """Number stored rows of :func:`in_topic_order` without gaps from each partition's
    next offset.

    The messages of every range are counted, and each range starts where the one before
    it ends, so only these counts (a row for each task and topic partition) are put in order.
    """
    # A place holds the number of its range above 33 bits of position in the range.
    numbered = placed.withColumn("range", F.shiftright("place", 33))
    counts = numbered.groupBy("topic_partition", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("topic_partition").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.create_map(*[F.lit(x).cast("bigint") for item in next_offsets.items() for x in item])
    begin = begin[F.col("topic_partition").cast("bigint")] + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    starts = counts.select("topic_partition", "range", (begin - F.col("first")).alias("shift"))
    found = numbered.join(F.broadcast(starts), ["topic_partition", "range"])
    return found.withColumn("msg_offset", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def write_messages(messages: DataFrame, target: str, topic: str | None = None, brokers: str | None = None) -> None:
    """Send messages to a Kafka topic when ``brokers`` is given, else append
    them to a Parquet folder at ``target``.

    The Kafka sink needs the spark-sql-kafka package on the classpath.
    """
    if brokers:
        (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", topic or target)
            .save()
        )
    else:
        messages.write.mode("append").parquet(target)
