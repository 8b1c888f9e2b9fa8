"""Hand-built inputs shared by the tests.

All messages and events here are made up for the tests; several break the
event contract on purpose.
"""

from __future__ import annotations

import json
from datetime import datetime

from tidemark.schemas import RAW_SCHEMA, TOPIC_SCHEMA

DAY = "2026-04-03"


def t(clock: str) -> str:
    return f"{DAY}T{clock}Z"


def event(event_id, event_type, event_time, ingested_at, quantity=None, price=None, **extra):
    """A wire event as the producer writes it (made up for the tests)."""
    body = {
        "schema_id": 1,
        "schema_version": 1,
        "event_id": event_id,
        "event_type": event_type,
        "event_time": event_time,
        "user_id": "user_7",
        "session_id": "sess_000000000001",
        "order_id": None if event_type == "page_view" else "ord_000000000001",
        "product_id": None if event_type == "page_view" else "sku_1001",
        "quantity": quantity,
        "price": price,
        "currency": "USD",
        "status": "paid",
        "payment_method": "card",
        "device": "web",
        "source": "direct",
        "ingested_at": ingested_at,
    }
    body.update(extra)
    body["raw_payload"] = json.dumps({k: v for k, v in body.items()}, sort_keys=True, separators=(",", ":"))
    return body


def worked_messages() -> list[tuple]:
    """Sixteen hand-worked events plus one cut-off message, as topic rows."""
    events = [
        event("e1", "order_paid", t("04:00:05"), t("04:00:06"), 2, 49.99),
        event("e2", "ORDER_PAID", t("04:00:59"), t("04:01:20"), None, 10.00, currency="usd", order_id=""),
        event("e3", "order_paid", t("04:01:00"), t("04:01:00"), 3, None),
        event("e4", "order_paid", t("04:02:10"), t("04:02:11"), 1, 100.00),
        event("e4", "order_cancelled", t("04:01:50"), t("04:02:20"), 1, 100.00),
        event("e5", "page_view", t("04:00:10"), t("04:00:30")),
        event("e5", "add_to_cart", t("04:00:20"), t("04:00:30"), 1, 5.00),
        event("e6", "order_created", t("04:03:01"), t("04:03:10"), 1, 20.00),
        event("e7", "order_created", t("04:03:02"), t("04:03:10"), 1, 20.00),
        event("e8", "order_created", t("04:03:03"), t("04:03:10"), 1, 20.00),
        event("e9", "order_cancelled", t("04:03:04"), t("04:03:10"), 1, 20.00),
        event("e10", "order_cancelled", t("04:03:05"), t("04:03:10"), 1, 20.00),
        event("e11", "refund", t("04:04:00"), t("04:04:01"), "abc", None),
        event("e12", "checkout_started", t("04:04:59"), t("04:05:00")),
        event(None, "page_view", t("04:00:00"), t("04:00:00")),
        event("e13", "page_view", "not-a-time", t("04:00:00")),
    ]
    values = [json.dumps(e, separators=(",", ":")) for e in events] + ['{"event_id":']
    broker = datetime(2026, 4, 3, 4, 10, 0)
    return [
        (0, offset, (json.loads(v).get("event_id") if v.endswith("}") else None), v, "shop_events", broker)
        for offset, v in enumerate(values)
    ]


def topic_frame(spark, rows):
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def raw_row(event_id, event_type, event_time, ingested_at, quantity=None, price=None, payload="{}", **extra):
    """A typed raw landing row (made up for the tests)."""
    from decimal import Decimal

    row = {
        "event_id": event_id,
        "event_type": event_type,
        "event_time": event_time,
        "user_id": "user_7",
        "session_id": "sess_1",
        "order_id": "ord_1",
        "product_id": "sku_1",
        "quantity": quantity,
        "price": None if price is None else Decimal(str(price)),
        "currency": "USD",
        "status": "paid",
        "payment_method": "card",
        "device": "web",
        "source": "direct",
        "ingested_at": ingested_at,
        "raw_payload": payload,
    }
    row.update(extra)
    return tuple(row[f.name] for f in RAW_SCHEMA.fields)
