"""The hand-worked messages end to end: landing, layers, metrics, export."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import topic_frame, worked_messages
from tidemark.operators import ingest, metrics, quality
from tidemark.operators.dedup import to_silver
from tidemark.operators.normalize import to_bronze
from tidemark.plans import export as job
from tidemark.operators import export as ops
from tidemark.session import work_dir


def m(clock: str) -> datetime:
    h, mi = clock.split(":")
    return datetime(2026, 4, 3, int(h), int(mi))


@pytest.fixture(scope="module")
def landed(spark):
    classified = ingest.classify(topic_frame(spark, worked_messages()))
    raw = ingest.landed_rows(classified, with_message_id=False)
    rejects = ingest.rejected_messages(classified)
    return raw.cache(), rejects.cache()


def test_rejects_have_one_reason_each(landed):
    raw, rejects = landed
    reasons = sorted(r["reject_reason"] for r in rejects.collect())
    assert reasons == ["bad_time", "malformed", "missing_required"]
    assert raw.count() == 14


def test_landing_is_lenient_on_optional_fields(landed):
    raw, _ = landed
    e11 = raw.where(F.col("event_id") == "e11").collect()[0]
    assert e11["quantity"] is None and e11["event_type"] == "refund"
    e2 = raw.where(F.col("event_id") == "e2").collect()[0]
    assert e2["event_type"] == "ORDER_PAID" and e2["currency"] == "usd" and e2["order_id"] == ""


def test_layers_and_metrics(landed):
    raw, _ = landed
    bronze = to_bronze(raw)
    silver = to_silver(bronze)
    assert bronze.count() == 14 and silver.count() == 12
    e4 = silver.where(F.col("event_id") == "e4").collect()[0]
    assert e4["event_type"] == "order_cancelled"  # later ingest beats later event time
    e5 = silver.where(F.col("event_id") == "e5").collect()[0]
    assert e5["event_type"] == "add_to_cart"  # event time breaks the ingest tie

    revenue = {r["metric_minute"]: (r[1], r[2]) for r in metrics.revenue_per_minute(silver).collect()}
    assert revenue == {m("04:00"): (2, Decimal("109.98")), m("04:01"): (1, Decimal("0.00"))}

    rate = {r["metric_minute"]: (r[1], r[2], r[3]) for r in metrics.cancellation_rate(silver).collect()}
    assert rate == {
        m("04:01"): (0, 1, Decimal("0E-8")),
        m("04:03"): (3, 2, Decimal("0.66666666")),
    }

    funnel = {r["metric_minute"]: tuple(r)[1:] for r in metrics.conversion_funnel(silver).collect()}
    assert funnel == {
        m("04:00"): (0, 1, 0, 2),
        m("04:01"): (0, 0, 0, 1),
        m("04:03"): (0, 0, 0, 0),
        m("04:04"): (0, 0, 1, 0),
    }


def test_combined_minute_metrics_equal_separate_tables(landed):
    silver = to_silver(to_bronze(landed[0]))
    split = metrics.split_minute_metrics(metrics.minute_metrics(silver))
    separate = {
        "gold_revenue_per_minute": metrics.revenue_per_minute(silver),
        "gold_order_cancellation_rate": metrics.cancellation_rate(silver),
        "gold_conversion_funnel": metrics.conversion_funnel(silver),
    }
    for name, table in separate.items():
        assert sorted(split[name].collect()) == sorted(table.select(*split[name].columns).collect())


def test_checks_on_worked_case(landed):
    bronze = to_bronze(landed[0])
    report = {r["check_name"]: (r["failures"], r["status"]) for r in quality.quality_report(bronze, to_silver(bronze)).collect()}
    assert report["accepted_values_bronze_events_event_type"] == (1, "fail")
    assert all(v == (0, "pass") for k, v in report.items() if k != "accepted_values_bronze_events_event_type")
    offending = [tuple(r) for r in quality.offending_values(bronze).collect()]
    assert ("event_type", "refund", 1) in offending
    repeated = {r["event_id"]: r["row_count"] for r in quality.repeated_keys(bronze).collect()}
    assert repeated == {"e4": 2, "e5": 2}


@pytest.mark.parametrize(
    "as_of, status",
    [("04:35:00", "pass"), ("04:35:01", "warn"), ("06:05:00", "warn"), ("06:05:01", "error")],
)
def test_freshness_limits_are_strict(spark, landed, as_of, status):
    stamp = F.lit(f"2026-04-03 {as_of}").cast("timestamp_ntz")
    row = quality.source_freshness(landed[0], stamp).collect()[0]
    assert row["status"] == status


def test_freshness_of_empty_table_is_error(spark, landed):
    row = quality.source_freshness(landed[0].limit(0), F.lit("2026-04-03 04:00:00").cast("timestamp_ntz")).collect()[0]
    assert row["max_ingested_at"] is None and row["status"] == "error"


def test_first_and_second_export_windows(spark, landed):
    bronze = to_bronze(landed[0])
    folder = work_dir(spark, "test-export")
    target, log = f"{folder}/target", f"{folder}/log"
    first = job.run_export(spark, bronze, target, log)
    assert (first.window_start, first.window_end, first.row_count) == (m("04:01"), m("04:06"), 11)
    second = job.run_export(spark, bronze, target, log)
    assert (second.window_start, second.window_end, second.row_count, second.exit_code) == (m("04:06"), m("04:11"), 0, 0)
    assert job.LakehouseTable(spark, target).read().count() == 11
    state = job.CheckpointLog(spark, log).current(ops.EXPORT_KEY)
    assert state["last_success_end"] == m("04:11") and state["row_count"] == 0


def test_crash_between_write_and_checkpoint_repeats_nothing(spark, landed):
    bronze = to_bronze(landed[0])
    folder = work_dir(spark, "test-crash")
    target, log = f"{folder}/target", f"{folder}/log"
    table = job.LakehouseTable(spark, target)
    table.ensure()
    start, end = job.first_window(bronze, ops.DEFAULT_WINDOW, None)
    table.write_windows(ops.window_rows(bronze, start, end).withColumn("window_start", ops.ts_literal(start)))
    rerun = job.run_export(spark, bronze, target, log)
    assert rerun.row_count == 11 and table.read().count() == 11
    history = job.CheckpointLog(spark, log).history().collect()
    assert len(history) == 1 and history[0]["row_count"] == 11


def test_window_ending_after_complete_until_is_held(spark, landed):
    bronze = to_bronze(landed[0])
    folder = work_dir(spark, "test-hold")
    result = job.run_export(spark, bronze, f"{folder}/t", f"{folder}/l", complete_until=m("04:05"))
    assert result.status == "HELD"
    assert job.CheckpointLog(spark, f"{folder}/l").current(ops.EXPORT_KEY) is None


def test_schema_drift_fails_and_keeps_checkpoint(spark, landed):
    folder = work_dir(spark, "test-drift")
    spark.range(3).withColumn("window_start", F.lit("2026-04-03 04:00:00").cast("timestamp_ntz")).write.partitionBy(
        "window_start"
    ).parquet(f"{folder}/t")
    result = job.run_export(spark, to_bronze(landed[0]), f"{folder}/t", f"{folder}/l")
    assert result.exit_code == 1 and "columns" in result.error
    assert job.CheckpointLog(spark, f"{folder}/l").current(ops.EXPORT_KEY) is None


def test_empty_source_window_ends_at_as_of_minute(spark, landed):
    start, end = job.first_window(landed[0].limit(0), ops.DEFAULT_WINDOW, datetime(2026, 4, 3, 5, 7, 42))
    assert (start, end) == (m("05:02"), m("05:07"))


def test_backfill_exports_every_row_once(spark, landed):
    bronze = to_bronze(landed[0])
    folder = work_dir(spark, "test-backfill")
    job.run_backfill(spark, bronze, f"{folder}/t", f"{folder}/l", windows_per_commit=1)
    exported = job.LakehouseTable(spark, f"{folder}/t").read()
    assert exported.count() == bronze.count()
    windows = [(r[0], r[1]) for r in job.CheckpointLog(spark, f"{folder}/l").history().orderBy("log_seq").select("last_success_start", "row_count").collect()]
    assert windows == [(m("04:00"), 13), (m("04:05"), 1)]


def test_every_exported_window_is_listed_with_its_rows(spark, landed):
    bronze = to_bronze(landed[0])
    folder = work_dir(spark, "test-window-counts")
    job.run_backfill(spark, bronze, f"{folder}/t", f"{folder}/l", windows_per_commit=1)
    found = job.LakehouseTable(spark, f"{folder}/t").window_counts().orderBy("window_start").collect()
    assert [(row["window_start"], row["row_count"]) for row in found] == [(m("04:00"), 13), (m("04:05"), 1)]
    assert all(row["window_start"] <= row["first_ingested_at"] <= row["last_ingested_at"] for row in found)


def test_failed_write_is_noted_and_keeps_the_checkpoint(spark, landed):
    bronze = to_bronze(landed[0])
    broken = bronze.withColumn("event_type", F.when(F.col("ingested_at").isNotNull(), F.raise_error(F.lit("disk full"))))
    folder = work_dir(spark, "test-failure")
    result = job.run_export(spark, broken, f"{folder}/t", f"{folder}/l")
    assert result.exit_code == 1 and result.window_start == m("04:01")
    log = job.CheckpointLog(spark, f"{folder}/l")
    assert [r["status"] for r in log.history().collect()] == ["FAILED"]
    assert log.current(ops.EXPORT_KEY) is None
    retry = job.run_export(spark, bronze, f"{folder}/t", f"{folder}/l")
    assert (retry.window_start, retry.row_count) == (m("04:01"), 11)
