"""Checkpoint history rules on a hand-built log (made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

from fixtures import raw_frame, raw_row
from tidemark.operators import export as ops
from tidemark.operators.normalize import to_bronze
from tidemark.plans import export as job
from tidemark.schemas import CHECKPOINT_LOG_SCHEMA
from tidemark.session import work_dir

T = datetime(2026, 5, 4, 8, 0)


def m(minutes: int) -> datetime:
    return T + timedelta(minutes=minutes)


KEY = ops.EXPORT_KEY
OTHER = ("replay_export", "dwh.silver_events", "lakehouse.silver_events")
UPPER = ("Lakehouse_Export", "dwh.bronze_events", "lakehouse.raw_events")
ONLY_FAILED = ("lakehouse_export", "dwh.bronze_events", "lakehouse.raw_events_v2")


def log_rows():
    return [
        (1, *KEY, m(0), m(5), "SUCCESS", 10, m(6)),
        (2, *KEY, m(5), m(10), "SUCCESS", 12, m(11)),
        (3, *KEY, m(10), m(15), "FAILED", None, m(16)),
        (4, *KEY, m(20), m(25), "SUCCESS", 7, m(26)),
        (5, *OTHER, m(0), m(5), "SUCCESS", 3, m(7)),
        (6, *UPPER, m(30), m(35), "SUCCESS", 1, m(36)),
        (7, *ONLY_FAILED, m(0), m(5), "FAILED", None, m(6)),
    ]


def test_state_takes_latest_success_and_keys_compare_exactly(spark):
    log = spark.createDataFrame(log_rows(), CHECKPOINT_LOG_SCHEMA)
    state = {tuple(r)[:3]: tuple(r)[3:] for r in ops.checkpoint_state(log).collect()}
    assert set(state) == {KEY, OTHER, UPPER}
    assert state[KEY] == (m(20), m(25), "SUCCESS", 7, m(26))
    nxt = {tuple(r)[:3]: tuple(r)[3:] for r in ops.next_windows(log).collect()}
    assert nxt[KEY] == (m(25), m(30)) and ONLY_FAILED not in nxt


def test_recording_is_an_upsert_and_idempotent(spark):
    folder = work_dir(spark, "test-upsert")
    spark.createDataFrame(log_rows(), CHECKPOINT_LOG_SCHEMA).write.parquet(f"{folder}/log")
    first = job.record_checkpoint(spark, f"{folder}/log", KEY, m(25), m(30), 4, as_of=m(31))
    second = job.record_checkpoint(spark, f"{folder}/log", KEY, m(25), m(30), 4, as_of=m(31))
    assert sorted(first.collect()) == sorted(second.collect())
    state = {tuple(r)[:3]: tuple(r)[3:] for r in first.collect()}
    assert state[KEY] == (m(25), m(30), "SUCCESS", 4, m(31)) and len(state) == 3
    failed = job.record_checkpoint(spark, f"{folder}/log", KEY, m(30), m(35), None, "FAILED", as_of=m(36))
    assert sorted(failed.collect()) == sorted(first.collect())
    fresh = ("new_job", "a", "b")
    added = {tuple(r)[:3] for r in job.record_checkpoint(spark, f"{folder}/log", fresh, m(0), m(5), 0, as_of=m(6)).collect()}
    assert fresh in added and len(added) == 4


def test_uncovered_rows_give_a_reason(spark):
    log = spark.createDataFrame(log_rows(), CHECKPOINT_LOG_SCHEMA)
    rows = [
        raw_row("early", "page_view", m(-1), m(-1)),
        raw_row("covered", "page_view", m(3), m(3)),
        raw_row("in_failed_window", "page_view", m(12), m(12)),
        raw_row("late", "page_view", m(25), m(25)),
    ]
    windows = ops.covered_windows(log, KEY)
    missing = ops.uncovered_rows(to_bronze(raw_frame(spark, rows)), windows)
    got = {r["event_id"]: r["reason"] for r in ops.with_reason(missing, m(0), m(25)).collect()}
    assert got == {"early": "before_first_window", "in_failed_window": "gap", "late": "after_last_window"}
