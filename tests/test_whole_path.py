"""Jobs that chain several steps, and reports without reference SQL."""

from __future__ import annotations

from datetime import datetime
from pyspark.sql import functions as F
from table_rows import spark_rows

from tidemark.operators import metrics
from tidemark.operators.dedup import to_silver
from tidemark.operators.normalize import to_bronze
from tidemark.plans import layers, messages
from tidemark.session import work_dir
from tidemark.sources.tables import read_outgoing, read_raw, read_topic
from tidemark.streaming import jobs

T0 = datetime(2026, 5, 4, 10, 0)


def test_published_events_arrive_once_and_unchanged(spark, tables_small):
    raw = jobs.publish_to_raw(spark, tables_small).cache()
    outgoing = read_outgoing(spark, tables_small)
    refused = messages.publish_rejects(spark, tables_small).select("event_id", "session_id").distinct().count()
    assert refused > 0 and raw.count() + messages.publish_rejects(spark, tables_small).count() == outgoing.count()
    same = ["event_id", "event_type", "user_id", "session_id", "order_id", "product_id", "quantity", "currency", "payment_method", "device", "source"]
    price = F.col("price").cast("decimal(18,2)").alias("price")
    assert raw.select(*same, price).exceptAll(outgoing.select(*same, price)).isEmpty()


def test_dashboard_equals_metrics_of_the_landed_topic(spark, tables_small):
    landed = jobs.stream_ingest(spark, tables_small)
    tables = metrics.split_minute_metrics(metrics.minute_metrics(to_silver(to_bronze(landed))))
    root = work_dir(spark, "test-dashboard")
    found = spark_rows(jobs.topic_to_dashboard(spark, tables_small))
    assert found and found == spark_rows(metrics.dashboard(tables))
    minutes = jobs.topic_to_dashboard(spark, tables_small, root)
    assert spark_rows(minutes) == found
    assert minutes.where("paid_event_count != order_paid_count").isEmpty()
    assert spark.read.parquet(f"{root}/reports/column_checks").count() == 6
    assert spark.read.parquet(f"{root}/reports/source_freshness").count() == 1


def test_estimated_ids_are_within_five_per_cent(spark, tables_medium):
    found = {row["layer"]: row for row in layers.approx_distinct_event_ids(spark, tables_medium).collect()}
    raw = read_raw(spark, tables_medium)
    for layer, table in (("raw", raw), ("silver", to_silver(to_bronze(raw)))):
        exact = table.select("event_id").distinct().count()
        assert found[layer]["row_count"] == table.count()
        assert abs(found[layer]["estimated_distinct_ids"] - exact) <= 0.05 * exact


def test_load_stats_count_every_message(spark, tables_small):
    stats = jobs.stream_load_stats(spark, tables_small).first()
    refused = messages.ingest_rejects(spark, tables_small).count()
    assert stats["rejected_rows"] == refused and stats["loaded_rows"] == read_topic(spark, tables_small).count() - refused
    assert stats["committed_batches"] >= 1 and stats["lag_messages"] == 0
