"""Physical-plan properties the jobs rely on at scale.

These read the executed plan text: the export's window bounds must reach the
Parquet scan, the dedup must cut each id to one row per map task before its
shuffle, the metric aggregates must have a partial stage, and no job may
plan a cartesian product or nested-loop join.
"""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from table_rows import data_root
from tidemark.plans import export, layers, messages


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def test_window_bounds_reach_the_scan(spark, tables):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(export.ingest_window_scan(spark, tables, datetime(2026, 5, 4, 12), datetime(2026, 5, 4, 12, 5)))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "GreaterThanOrEqual(ingested_at,2026-05-04T12:00)" in scan
    assert "LessThan(ingested_at,2026-05-04T12:05)" in scan


def test_dedup_limits_each_id_before_the_shuffle(spark, tables):
    plan = plan_of(layers.silver_events(spark, tables))
    lines = [line.strip() for line in plan.split("\n")]
    exchange = next(i for i, line in enumerate(lines) if "hashpartitioning(event_id" in line)
    below = "\n".join(lines[exchange + 1 :])
    assert "WindowGroupLimit" in below and "Partial" in below


@pytest.mark.parametrize(
    "job", [layers.gold_revenue_per_minute, layers.gold_conversion_funnel, layers.quality_report, layers.duplicate_keys]
)
def test_aggregates_combine_before_the_shuffle(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert "partial_" in plan


@pytest.mark.parametrize(
    "job",
    [
        layers.layer_counts,
        layers.tied_versions,
        layers.restated_minutes,
        export.export_uncovered_rows,
        messages.reject_summary,
        messages.contract_violations,
    ],
)
def test_no_cartesian_products(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_messages_are_parsed_once(spark, tables):
    plan = plan_of(messages.contract_violations(spark, tables))
    assert plan.count("parseJson") == 1
    plan = plan_of(messages.ingest_rejects(spark, tables))
    assert plan.count("parseJson") == 1
