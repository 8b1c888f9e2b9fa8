"""Landing topic messages: field extraction, typing and rejects.

A message is parsed twice inside the JVM: ``from_json`` with sixteen string
fields gives each landing field's text exactly as written, and
``try_parse_json`` gives a VARIANT used for the JSON type of the fields that
must be strings. Every message gets exactly one outcome: a typed raw row or a
single reject reason, so the raw table and the quarantine together cover the
topic once. All of it is one projection with no shuffle, valid on a batch or
a streaming DataFrame.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import field_texts, is_json_object, parse_variant, with_variant_kinds
from tidemark.functions.time import format_iso_z, parse_iso_utc
from tidemark.schemas import RAW_COLUMNS, TEXT_LIMITS

# Fields a message must carry (non-null) to land.
REQUIRED_FIELDS = ("event_id", "event_type", "event_time", "user_id", "session_id", "ingested_at")
# Required fields that must be JSON strings.
REQUIRED_TEXT_FIELDS = ("event_id", "event_type", "user_id", "session_id")
# Reject reasons, in the order they are tested; the first that applies wins.
REJECT_REASONS = ("malformed", "missing_required", "bad_time", "bad_type", "too_long")

MESSAGE_ID = ["topic_partition", "msg_offset"]


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed VARIANT), ``is_object`` and ``_f`` (a struct of
    the sixteen landing fields as text, NULL unless the value is an object)."""
    staged = messages.withColumn("_v", parse_variant("msg_value"))
    staged = staged.withColumn("is_object", is_json_object("msg_value", F.col("_v")))
    return staged.withColumn(
        "_f", F.when(F.col("is_object"), field_texts("msg_value", RAW_COLUMNS))
    )


def extracted_fields(messages: DataFrame) -> DataFrame:
    """Message id, ``is_object`` and the sixteen landing fields as text."""
    parsed = parse_messages(messages)
    return parsed.select(
        *MESSAGE_ID,
        "is_object",
        *[F.col(f"_f.{name}").alias(name) for name in RAW_COLUMNS],
    )


def _text(name: str) -> Column:
    return F.col(f"_f.{name}")


def classify(messages: DataFrame) -> DataFrame:
    """Parse messages and add ``reject_reason`` (NULL when accepted) and the
    typed landing columns."""
    parsed = with_variant_kinds(parse_messages(messages), "_v", REQUIRED_TEXT_FIELDS)
    parsed = parsed.withColumns(
        {"_event_time": parse_iso_utc(_text("event_time")), "_ingested_at": parse_iso_utc(_text("ingested_at"))}
    )
    event_time = F.col("_event_time")
    ingested_at = F.col("_ingested_at")
    missing = _any([_text(n).isNull() for n in REQUIRED_FIELDS])
    bad_time = event_time.isNull() | ingested_at.isNull()
    bad_type = _any([F.col(f"_k_{n}") != "STRING" for n in REQUIRED_TEXT_FIELDS])
    too_long = _any(
        [F.coalesce(F.length(_text(n)) > limit, F.lit(False)) for n, limit in TEXT_LIMITS.items()]
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(missing, F.lit("missing_required"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_type, F.lit("bad_type"))
        .when(too_long, F.lit("too_long"))
    )
    typed = {
        "event_time": event_time,
        "ingested_at": ingested_at,
        "quantity": F.when(_text("quantity").rlike(r"^-?[0-9]+$"), _text("quantity").try_cast("int")),
        "price": _text("price").try_cast("decimal(18,2)"),
    }
    classified = parsed.select(
        "*",
        reason.alias("reject_reason"),
        *[typed.get(n, _text(n)).alias(f"_typed_{n}") for n in RAW_COLUMNS],
    )
    # Counting outcomes here also keeps later filters on reject_reason above
    # this step, so each message is parsed and classified once instead of
    # once per reference inside a pushed-down filter.
    return classified.observe(
        f"landing_outcomes_{uuid.uuid4().hex[:8]}",
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def mended(messages: DataFrame) -> DataFrame:
    """Repair two faults in ``msg_value``: one byte-order mark at its start is dropped,
    and an absent or null ``ingested_at`` becomes ``broker_time``, cut to the second.

    The time is added behind the object's other fields, where it holds over a null
    before it; all else in the text stays as it is.
    """
    text = F.regexp_replace("msg_value", r"^\x{FEFF}", "")
    staged = messages.withColumn("msg_value", text)
    staged = staged.withColumn("_untimed", field_texts("msg_value", ("ingested_at",))["ingested_at"].isNull())
    staged = staged.withColumn("_untimed", F.col("_untimed") & is_json_object("msg_value", parse_variant("msg_value")))
    field = F.concat(F.lit('"ingested_at":"'), format_iso_z(F.col("broker_time")), F.lit('"}'))
    body = F.regexp_replace("msg_value", r"\}\s*\z", "")
    timed = F.concat(body, F.when(body.rlike(r"^\s*\{\s*\z"), "").otherwise(","), field)
    return staged.withColumn("msg_value", F.when(F.col("_untimed") & F.col("broker_time").isNotNull(), timed).otherwise(F.col("msg_value"))).drop("_untimed")


def outcomes(classified: DataFrame) -> DataFrame:
    """What the landed and the refused rows need, without the parsed message.

    An accepted message's text is left out, since its typed columns replace it.
    """
    refused = F.when(F.col("reject_reason").isNotNull(), F.col("msg_value")).alias("msg_value")
    typed = [f"_typed_{name}" for name in RAW_COLUMNS]
    return classified.select(*MESSAGE_ID, "msg_key", refused, "reject_reason", *typed)


def landed_rows(classified: DataFrame, with_message_id: bool = True) -> DataFrame:
    """Accepted messages as typed raw rows."""
    ids = MESSAGE_ID if with_message_id else []
    return classified.where(F.col("reject_reason").isNull()).select(
        *ids, *[F.col(f"_typed_{n}").alias(n) for n in RAW_COLUMNS]
    )


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Refused messages with their reason; key and value copied unchanged."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        *MESSAGE_ID, "msg_key", "msg_value", "reject_reason"
    )


def reject_summary(classified: DataFrame) -> DataFrame:
    """Refused messages per partition and reason, with their share of the
    partition's messages.

    One aggregate per partition counts every message and every reason at
    once, so no join is needed; the reasons are then unpivoted and empty ones
    dropped.
    """
    reason = F.col("reject_reason")
    per_partition = classified.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(reason == r).alias(r) for r in REJECT_REASONS],
    )
    stacked = per_partition.select(
        "topic_partition",
        "_total",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("reject_reason"), F.col(r).alias("rejected_messages"))
                    for r in REJECT_REASONS
                ]
            )
        ),
    )
    return stacked.where(F.col("rejected_messages") > 0).select(
        "topic_partition",
        "reject_reason",
        F.col("rejected_messages").cast("bigint"),
        (F.col("rejected_messages") / F.col("_total")).cast("double").alias("share_of_partition"),
    )
