"""Table schemas, code lists and limits shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen columns of the raw landing table, in table order. Bronze, silver
# and the export keep the same names and order.
RAW_COLUMNS = [
    "event_id",
    "event_type",
    "event_time",
    "user_id",
    "session_id",
    "order_id",
    "product_id",
    "quantity",
    "price",
    "currency",
    "status",
    "payment_method",
    "device",
    "source",
    "ingested_at",
    "raw_payload",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("raw_payload", T.StringType()),
    ]
)

# The lakehouse copy differs from bronze only in price, which is a double.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DoubleType()) if f.name == "price" else f
        for f in RAW_SCHEMA.fields
    ]
)

# Messages as the event topic delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("broker_time", T.TimestampNTZType()),
    ]
)

# Landed rows with the coordinates of the message they came from.
LANDED_WITH_IDS_SCHEMA = T.StructType(
    [T.StructField("topic_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType())]
    + RAW_SCHEMA.fields
)

# Refused messages with the first reason that applies.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

# Typed events waiting to be published.
OUTGOING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("voucher_code", T.StringType()),
        T.StructField("shipping_city", T.StringType()),
    ]
)

# Append-only history of the export checkpoint; the current state of a key is
# its newest SUCCESS row.
CHECKPOINT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_seq", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("last_success_start", T.TimestampNTZType()),
        T.StructField("last_success_end", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CHECKPOINT_KEY = ["job_name", "source_table", "target_table"]
CHECKPOINT_STATE_COLUMNS = [
    "job_name",
    "source_table",
    "target_table",
    "last_success_start",
    "last_success_end",
    "status",
    "row_count",
    "updated_at",
]

# The six event types of the contract and the status each one carries, in
# the same order: page_view/viewed, add_to_cart/carted, and so on.
EVENT_TYPES = (
    "page_view",
    "add_to_cart",
    "checkout_started",
    "order_created",
    "order_paid",
    "order_cancelled",
)
STATUSES = ("viewed", "carted", "checkout_started", "created", "paid", "cancelled")
STATUS_BY_TYPE = dict(zip(EVENT_TYPES, STATUSES))

# Declared text lengths of the landing table: ids 64, codes 32, currency 8.
TEXT_LIMITS = {
    "event_id": 64,
    "user_id": 64,
    "session_id": 64,
    "order_id": 64,
    "product_id": 64,
    "event_type": 32,
    "status": 32,
    "payment_method": 32,
    "device": 32,
    "source": 32,
    "currency": 8,
}

# Code columns that bronze lower-cases; currency is upper-cased instead.
LOWERED_CODES = ("event_type", "status", "payment_method", "device", "source")

# Fields that schema evolution added to the event; they have no landing column
# and live only inside raw_payload.
EVOLVED_FIELDS = ("campaign_id", "voucher_code", "shipping_city")
