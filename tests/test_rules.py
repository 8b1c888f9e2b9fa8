"""Rules on small hand-built rows: rates, tie-breaks, time parsing, contract
codes, publishing and the evolved payload fields."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import event, raw_frame, raw_row, topic_frame
from tidemark.functions.time import parse_iso_utc
from tidemark.operators import contract, ingest, metrics, publish
from tidemark.operators.dedup import tied_versions, to_silver
from tidemark.operators.normalize import to_bronze
from tidemark.schemas import OUTGOING_SCHEMA

T0 = datetime(2026, 4, 3, 4, 0, 0)


def minute_rows(created: int, cancelled: int):
    rows = [raw_row(f"c{i}", "order_created", T0, T0) for i in range(created)]
    rows += [raw_row(f"x{i}", "order_cancelled", T0, T0) for i in range(cancelled)]
    return rows


@pytest.mark.parametrize(
    "created, cancelled, rate",
    [(16, 16, "1.00000000"), (14, 27, "1.92857142"), (0, 1, "0E-8"), (3, 2, "0.66666666"), (3, 1, "0.33333333")],
)
def test_cancellation_rate_is_truncated(spark, created, cancelled, rate):
    silver = to_silver(raw_frame(spark, minute_rows(created, cancelled)))
    row = metrics.cancellation_rate(silver).collect()[0]
    assert (row["created_order_count"], row["cancelled_order_count"]) == (created, cancelled)
    assert row["cancellation_rate"] == Decimal(rate)


def test_full_ties_go_to_the_greater_payload_in_any_order(spark):
    a = raw_row("e1", "order_paid", T0, T0, payload='{"v":"a"}')
    b = raw_row("e1", "order_cancelled", T0, T0, payload='{"v":"b"}')
    for rows in ([a, b], [b, a], [b, a, a, b]):
        silver = to_silver(raw_frame(spark, rows)).collect()
        assert len(silver) == 1 and silver[0]["raw_payload"] == '{"v":"b"}'


def test_null_payload_loses_the_tie(spark):
    a = raw_row("e1", "order_paid", T0, T0, payload=None)
    b = raw_row("e1", "order_cancelled", T0, T0, payload="")
    assert to_silver(raw_frame(spark, [a, b])).collect()[0]["event_type"] == "order_cancelled"


def test_rows_without_id_or_time_are_dropped_from_silver(spark):
    rows = [raw_row(None, "order_paid", T0, T0), raw_row("e2", "order_paid", None, T0), raw_row("e3", "order_paid", T0, T0)]
    assert [r["event_id"] for r in to_silver(raw_frame(spark, rows)).collect()] == ["e3"]


def test_tied_versions_lists_only_real_ties(spark):
    rows = [
        raw_row("e1", "order_paid", T0, T0, payload="a"),
        raw_row("e1", "order_paid", T0, T0, payload="b"),
        raw_row("e2", "order_paid", T0, T0, payload="a"),
        raw_row("e2", "order_paid", T0, T0, payload="a"),
        raw_row("e3", "order_paid", T0, datetime(2026, 4, 3, 4, 0, 1), payload="a"),
        raw_row("e3", "order_paid", T0, T0, payload="b"),
    ]
    result = [tuple(r) for r in tied_versions(to_bronze(raw_frame(spark, rows))).collect()]
    assert result == [("e1", T0, T0, 2, 2)]


def test_bronze_is_idempotent_and_keeps_blanks(spark):
    row = raw_row("e1", "Order_Paid ", T0, T0, order_id="", product_id="  ", currency="usd")
    once = to_bronze(raw_frame(spark, [row]))
    twice = to_bronze(once)
    assert once.collect() == twice.collect()
    r = once.collect()[0]
    assert (r["event_type"], r["order_id"], r["product_id"], r["currency"]) == ("order_paid ", None, "  ", "USD")


def test_revenue_defaults(spark):
    rows = [
        raw_row("a", "order_paid", T0, T0, quantity=None, price=10),
        raw_row("b", "order_paid", T0, T0, quantity=3, price=None),
        raw_row("c", "order_paid", T0, T0, quantity=2, price=Decimal("0.01")),
    ]
    row = metrics.revenue_per_minute(to_silver(raw_frame(spark, rows))).collect()[0]
    assert (row["paid_event_count"], row["gross_revenue"]) == (3, Decimal("10.02"))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-04-03T04:00:05Z", datetime(2026, 4, 3, 4, 0, 5)),
        ("2026-04-03 04:00:05", datetime(2026, 4, 3, 4, 0, 5)),
        ("2026-04-03T06:00:05+02:00", datetime(2026, 4, 3, 4, 0, 5)),
        ("2026-04-03T04:00:05.987Z", datetime(2026, 4, 3, 4, 0, 5)),
        ("2026-04-03T01:30:05-02:30", datetime(2026, 4, 3, 4, 0, 5)),
        ("2026-04-03", None),
        ("not-a-time", None),
        ("2026-13-03T04:00:05Z", None),
        ("2026-04-03T04:00:05+0200", None),
    ],
)
def test_iso_time_reading(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_iso_utc("t").alias("u")).collect()[0]
    assert row["u"] == expected


def _messages(spark, values):
    return topic_frame(spark, [(0, i, None, v, "shop_events", T0) for i, v in enumerate(values)])


def test_contract_codes(spark):
    # Made-up messages, each breaking the contract in one way.
    no_user = event("a1", "order_paid", "x", "y")
    del no_user["user_id"]
    text_quantity = event("a2", "order_paid", "x", "y", quantity="2")
    upper_type = event("a3", "ORDER_PAID", "x", "y")
    float_quantity = event("a4", "order_paid", "x", "y", quantity=2.0)
    valid = event("a5", "order_paid", "x", "y", quantity=2, price=10)
    values = [json.dumps(e) for e in (no_user, text_quantity, upper_type, float_quantity, valid)] + ["[1]", "﻿{}"]
    got = {r["msg_offset"]: r["violations"] for r in contract.contract_violations(_messages(spark, values)).collect()}
    assert got == {
        0: ["missing:user_id"],
        1: ["type:quantity"],
        2: ["enum:event_type"],
        3: ["type:quantity"],
        5: ["malformed"],
        6: ["malformed"],
    }


def test_extra_keys_load_with_the_same_columns(spark):
    body = event("a1", "order_paid", "2026-04-03T04:00:00Z", "2026-04-03T04:00:01Z", campaign_id="cmp_1", surprise={"x": 1})
    raw = ingest.landed_rows(ingest.classify(_messages(spark, [json.dumps(body)])), with_message_id=False)
    assert raw.columns == [f.name for f in raw.schema.fields] and len(raw.columns) == 16
    assert raw.count() == 1


def test_reject_order_and_lengths(spark):
    long_id = event("e" * 65, "order_paid", "2026-04-03T04:00:00Z", "2026-04-03T04:00:00Z")
    numeric_user = event("e1", "order_paid", "2026-04-03T04:00:00Z", "2026-04-03T04:00:00Z", user_id=7)
    bad_and_missing = event("e2", "order_paid", "later", "2026-04-03T04:00:00Z", session_id=None)
    values = [json.dumps(long_id), json.dumps(numeric_user), json.dumps(bad_and_missing), "ping", None]
    got = {r["msg_offset"]: r["reject_reason"] for r in ingest.rejected_messages(ingest.classify(_messages(spark, values))).collect()}
    assert got == {0: "too_long", 1: "bad_type", 2: "missing_required", 3: "malformed", 4: "malformed"}


def _outgoing(spark, rows):
    return spark.createDataFrame(rows, OUTGOING_SCHEMA)


def outgoing_row(event_id="o1", event_type="order_paid", **extra):
    """An outgoing event (made up for the tests)."""
    row = dict(
        event_id=event_id,
        event_type=event_type,
        event_time=T0,
        user_id="user_1",
        session_id="sess_1",
        order_id="ord_1",
        product_id="sku_1",
        quantity=2,
        price=12.5,
        currency="USD",
        payment_method="card",
        device="web",
        source="ads",
        ingested_at=datetime(2026, 4, 3, 4, 0, 3),
        campaign_id=None,
        voucher_code="VIP20",
        shipping_city="Zürich",
    )
    row.update(extra)
    return tuple(row[f.name] for f in OUTGOING_SCHEMA.fields)


def test_publish_round_trip(spark):
    rows = [outgoing_row(), outgoing_row("o2", "ORDER_PAID"), outgoing_row("o3", currency=None)]
    frame = _outgoing(spark, rows)
    messages = publish.publish_messages(frame, 3, 4).collect()
    assert [m["msg_key"] for m in messages] == ["o1"]
    value = json.loads(messages[0]["msg_value"])
    assert value["status"] == "paid" and value["schema_id"] == 3 and value["schema_version"] == 4
    assert value["event_time"] == "2026-04-03T04:00:00Z" and value["price"] == 12.5 and value["quantity"] == 2
    assert value["shipping_city"] == "Zürich" and value["campaign_id"] is None
    payload = json.loads(value["raw_payload"])
    assert "raw_payload" not in payload and payload == {k: v for k, v in value.items() if k != "raw_payload"}
    rejects = {r["event_id"]: r["violations"] for r in contract.publish_rejects(frame).collect()}
    assert rejects == {"o2": ["enum:event_type"], "o3": ["missing:currency"]}
    # A published message lands again with the same values.
    topic = topic_frame(spark, [(0, 0, messages[0]["msg_key"], messages[0]["msg_value"], "shop_events", T0)])
    landed = ingest.landed_rows(ingest.classify(topic), with_message_id=False).collect()[0]
    assert (landed["event_id"], landed["price"], landed["quantity"], landed["status"]) == ("o1", Decimal("12.50"), 2, "paid")


def test_raise_on_violations_reports_count_and_sample(spark):
    from tidemark.operators.contract import ContractViolation, raise_on_violations

    good = event("a1", "order_paid", "x", "y", quantity=1, price=1)
    bad = event("a2", "ORDER_PAID", "x", "y")
    contract.raise_on_violations(_messages(spark, [json.dumps(good)]))
    with pytest.raises(ContractViolation, match="1 messages break the event contract.*enum:event_type"):
        raise_on_violations(_messages(spark, [json.dumps(good), json.dumps(bad)]))


def test_publish_then_land_returns_the_same_events(spark, tables_small):
    from tidemark.operators.publish import publishable, status_of
    from tidemark.schemas import RAW_COLUMNS
    from tidemark.sources.tables import read_outgoing

    outgoing = read_outgoing(spark, tables_small).cache()
    published = publish.publish_messages(outgoing)
    topic = published.select(
        F.lit(0).alias("topic_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        "msg_key",
        "msg_value",
        F.lit("shop_events").alias("topic"),
        F.lit(T0).cast("timestamp_ntz").alias("broker_time"),
    )
    classified = ingest.classify(topic).cache()
    assert ingest.rejected_messages(classified).count() == 0
    landed = ingest.landed_rows(classified, with_message_id=False)
    expected = publishable(outgoing).select(
        *[
            F.col("price").cast("string").try_cast("decimal(18,2)").alias("price")
            if c == "price"
            else status_of(F.col("event_type")).alias("status")
            if c == "status"
            else F.col(c)
            for c in RAW_COLUMNS
            if c != "raw_payload"
        ]
    )
    got = landed.drop("raw_payload")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
