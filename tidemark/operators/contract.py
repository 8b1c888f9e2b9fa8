"""The 21-field event contract: validating messages and outgoing rows.

Validation produces a sorted array of violation codes per row instead of
stopping at the first bad event, so one pass reports every break and the
rows can be split into publishable and quarantined ones. Codes:

* ``missing:F`` a required field absent, null or NULL;
* ``type:F`` a present value of the wrong JSON type;
* ``enum:F`` a type or status outside its list;
* ``length:F`` text over its declared length (outgoing rows only);
* ``malformed`` alone when a message is not one JSON object.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import field_texts, is_json_object, kind_of, parse_variant, with_variant_kinds
from tidemark.schemas import EVENT_TYPES, STATUSES, TEXT_LIMITS

# Contract fields and their JSON types: required ones must be present and
# non-null, optional ones may be absent or null.
REQUIRED_CONTRACT = {
    "schema_id": "integer",
    "schema_version": "integer",
    "event_id": "string",
    "event_type": "string",
    "event_time": "string",
    "user_id": "string",
    "session_id": "string",
    "currency": "string",
    "status": "string",
    "payment_method": "string",
    "device": "string",
    "source": "string",
    "ingested_at": "string",
    "raw_payload": "string",
}
OPTIONAL_CONTRACT = {
    "order_id": "string",
    "product_id": "string",
    "campaign_id": "string",
    "voucher_code": "string",
    "shipping_city": "string",
    "quantity": "integer",
    "price": "number",
}
ENUMS = {"event_type": EVENT_TYPES, "status": STATUSES}

# Columns an outgoing row must have non-null to be publishable.
PUBLISH_REQUIRED = (
    "event_id",
    "event_type",
    "event_time",
    "user_id",
    "session_id",
    "currency",
    "payment_method",
    "device",
    "source",
    "ingested_at",
)


def _codes(candidates: list[Column]) -> Column:
    """Sorted distinct non-null codes (``array_except`` against a NULL drops
    NULLs and repeats without a lambda, so it stays in generated code)."""
    return F.array_sort(F.array_except(F.array(*candidates), F.array(F.lit(None).cast("string"))))


def _flagged(candidates: list[Column]) -> Column:
    """True when any code applies: a cheap test to filter on, so the code
    array is built only for rows that are kept."""
    return F.coalesce(reduce(lambda a, b: a | b, [c.isNotNull() for c in candidates]), F.lit(False))


def _type_matches(kind: Column, expected: str) -> Column:
    if expected == "number":
        return kind.isin("integer", "number")
    return kind == expected


def message_violations(messages: DataFrame) -> DataFrame:
    """Every message with its violation codes (an empty array when valid)."""
    names = list(REQUIRED_CONTRACT) + list(OPTIONAL_CONTRACT)
    staged = messages.withColumn("_v", parse_variant("msg_value"))
    staged = staged.withColumn("_obj", is_json_object("msg_value", F.col("_v")))
    staged = staged.withColumn("_t", field_texts("msg_value", names))
    staged = with_variant_kinds(staged, "_v", names)
    contract = {**REQUIRED_CONTRACT, **OPTIONAL_CONTRACT}
    staged = staged.withColumns(
        {
            f"_kind_{name}": kind_of(F.col(f"_k_{name}"), F.col(f"_t.{name}") if expected == "integer" else None)
            for name, expected in contract.items()
        }
    )
    candidates: list[Column] = []
    for name, expected in contract.items():
        kind = F.col(f"_kind_{name}")
        absent = kind.isin("missing", "null")
        if name in REQUIRED_CONTRACT:
            candidates.append(F.when(absent, F.lit(f"missing:{name}")))
        candidates.append(F.when(~absent & ~_type_matches(kind, expected), F.lit(f"type:{name}")))
        if name in ENUMS:
            candidates.append(
                F.when((kind == "string") & ~F.col(f"_t.{name}").isin(*ENUMS[name]), F.lit(f"enum:{name}"))
            )
    violations = F.when(~F.col("_obj"), F.array(F.lit("malformed"))).otherwise(_codes(candidates))
    flagged = ~F.col("_obj") | _flagged(candidates)
    checked = staged.select(
        "topic_partition", "msg_offset", "msg_key", violations.alias("violations"), flagged.alias("_flagged")
    )
    # Counting checked and failing messages also keeps a later filter on
    # _flagged above this step, so the checks run once per message.
    return checked.observe(
        f"contract_checks_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("_flagged")).alias("failing"),
    )


def contract_violations(messages: DataFrame) -> DataFrame:
    """Messages with at least one violation."""
    return message_violations(messages).where(F.col("_flagged")).drop("_flagged")


def violation_summary(violations: DataFrame) -> DataFrame:
    """Messages per violation code and the first message carrying it (lowest
    partition, then lowest offset). A partial aggregate per code."""
    exploded = violations.select(
        "topic_partition", "msg_offset", F.explode("violations").alias("violation")
    )
    per_code = exploded.groupBy("violation").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min(F.struct("topic_partition", "msg_offset")).alias("_first"),
    )
    return per_code.select(
        "violation",
        F.col("messages").cast("bigint"),
        F.col("_first.topic_partition").alias("first_partition"),
        F.col("_first.msg_offset").alias("first_offset"),
    )


def _outgoing_candidates(outgoing: DataFrame) -> list[Column]:
    candidates = [F.when(F.col(n).isNull(), F.lit(f"missing:{n}")) for n in PUBLISH_REQUIRED]
    candidates.append(
        F.when(
            F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EVENT_TYPES),
            F.lit("enum:event_type"),
        )
    )
    for name, limit in TEXT_LIMITS.items():
        if name in outgoing.columns:
            candidates.append(F.when(F.length(name) > limit, F.lit(f"length:{name}")))
    return candidates


def publishable_condition(outgoing: DataFrame) -> Column:
    """True for an outgoing row that breaks no publishing rule."""
    return ~_flagged(_outgoing_candidates(outgoing))


def publish_rejects(outgoing: DataFrame) -> DataFrame:
    """Outgoing rows that may not be published, with the rules they break."""
    candidates = _outgoing_candidates(outgoing)
    return outgoing.where(_flagged(candidates)).select(
        "event_id", "session_id", "event_type", _codes(candidates).alias("violations")
    )


class ContractViolation(ValueError):
    """Messages break the event contract."""


def raise_on_violations(messages: DataFrame, sample: int = 5) -> None:
    """Stop when any message breaks the contract, as a producer that
    validates before sending does. The error carries how many messages
    break it and up to ``sample`` of them; only that sample reaches the
    driver."""
    broken = contract_violations(messages)
    examples = broken.limit(sample).collect()
    if examples:
        total = broken.count()
        shown = "; ".join(f"{r['topic_partition']}/{r['msg_offset']}: {','.join(r['violations'])}" for r in examples)
        raise ContractViolation(f"{total} messages break the event contract, e.g. {shown}")
