"""Quarantined messages are mended and loaded once. All messages are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from table_rows import spark_rows

from tidemark.schemas import TOPIC_SCHEMA
from tidemark.session import work_dir
from tidemark.sources.tables import read_topic
from tidemark.streaming import jobs, landing

ARRIVED = datetime(2026, 5, 4, 7, 8, 9, 999999)
EVENT = '"event_id":"e","event_type":"page_view","event_time":"2026-05-04T01:02:03Z","user_id":"u","session_id":"s"'
TIMED = EVENT + ',"ingested_at":"2026-05-04T02:00:00Z"'
MARK = "\ufeff"  # a byte-order mark
MESSAGES = {
    "{" + TIMED + "}": None,  # never quarantined
    MARK + "{" + TIMED + "}": ("malformed", "loaded", None, 2),
    MARK + MARK + "{" + TIMED + "}": ("malformed", "kept", "malformed", None),
    "{" + EVENT + ' , "note":"}" } \n': ("missing_required", "loaded", None, 7),
    '{"ingested_at":null,' + EVENT + "}": ("missing_required", "loaded", None, 7),
    MARK + "{" + EVENT + "}": ("malformed", "loaded", None, 7),
    '{"ingested_at":"soon",' + EVENT + "}": ("bad_time", "kept", "bad_time", None),
    "{ }": ("missing_required", "kept", "missing_required", None),
    "{" + EVENT: ("malformed", "kept", "malformed", None),
    "{" + EVENT.replace('"u"', "5") + "}": ("missing_required", "kept", "bad_type", None),
    "": ("malformed", "kept", "malformed", None),
}


def test_each_fault_is_mended_or_kept(spark):
    folder = work_dir(spark, "test-replay")
    rows = [(0, n, "k", text, "shop_events", ARRIVED) for n, text in enumerate([*MESSAGES, None])]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{folder}/topic_messages.parquet")
    found = {row["msg_offset"]: row for row in jobs.quarantine_replay(spark, folder).collect()}
    for number, want in enumerate([*MESSAGES.values(), ("malformed", "kept", "malformed", None)]):
        row = found.get(number)
        got = row and (row["reject_reason"], row["outcome"], row["new_reason"], row["ingested_at"] and row["ingested_at"].hour)
        assert got == want, rows[number][3]
        if row and row["outcome"] == "loaded":
            assert row["event_id"] == "e" and row["ingested_at"].microsecond == 0


def test_every_message_is_held_once_and_a_second_replay_loads_nothing(spark, tables_small):
    _, raw, quarantine = jobs._drain_topic(spark, f"{tables_small}/topic_messages.parquet")
    topic = read_topic(spark, tables_small)
    before = {(r["topic_partition"], r["msg_offset"]): r for r in landing.read_quarantined(spark, quarantine).collect()}
    first = landing.replay_quarantine(topic, raw, quarantine).collect()
    assert len(first) == len(before) and {r["outcome"] for r in first} == {"loaded", "kept"}
    landed = spark.read.schema(landing.LANDED_SCHEMA).parquet(raw)
    kept = landing.read_quarantined(spark, quarantine, raw)
    held = landed.select("topic_partition", "msg_offset").unionByName(kept.select("topic_partition", "msg_offset"))
    assert spark_rows(held) == spark_rows(topic.select("topic_partition", "msg_offset"))
    assert all(before[r["topic_partition"], r["msg_offset"]] == r for r in kept.select(*landing.QUARANTINE_SCHEMA.names).collect())
    count = landed.count()
    second = landing.replay_quarantine(topic, raw, quarantine).collect()
    assert {r["outcome"] for r in second} <= {"kept"} and spark.read.parquet(raw).count() == count
