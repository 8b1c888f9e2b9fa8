"""Jobs that are cut off, repeated or given more data, and inputs in part files."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from fixtures import raw_frame, raw_row, topic_frame, worked_messages
from table_rows import data_root, spark_rows

from tidemark.functions.json import field_texts, is_json_object, parse_variant
from tidemark.operators.normalize import to_bronze
from tidemark.plans import export, messages
from tidemark.session import use_utc, work_dir
from tidemark.streaming import jobs, landing, layers as streamed
from tidemark.streaming.layers import StreamedLayers

T0 = datetime(2026, 5, 4, 10, 0)


def paid(number: int, seconds: int, price: str = "5.00") -> tuple:
    at = T0 + timedelta(seconds=seconds)
    return raw_row(f"e{number}", "order_paid", at, at, payload=price)


@pytest.mark.parametrize(
    "text, is_object",
    [
        ('{"a": 1}', True),
        (' {"a": 1}\n', True),
        ('{"a": 1, "a": 2}', True),
        ('{"a": 1}{"b": 2}', False),
        ('{"a": 1}, {"b": 2}', False),
        ('{"a": 1} junk }', False),
        ("[1]", False),
        ("", False),
        (None, False),
    ],
)
def test_one_json_object(spark, text, is_object):
    use_utc(spark)
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(is_json_object("t", parse_variant("t"))).first()[0] is is_object


def test_numbers_stay_as_written(spark):
    text = '{"price": 12.50, "quantity": 1e7, "order_id": 1234567890123456.78, "user_id": "12.50", "note": "\\"price\\": 12.5"}'
    fields = field_texts("t", ["price", "quantity", "order_id", "user_id"])
    row = spark.createDataFrame([(text,)], "t string").select(fields.alias("f")).select("f.*").first()
    assert tuple(row) == ("12.50", "1e7", "1234567890123456.78", "12.50")


@pytest.mark.parametrize(
    ("text", "price"),
    [
        ('{"meta":{"price":12.50},"price":12.5}', "12.5"),
        ('{"price":12.50,"meta":{"price":12.5}}', "12.50"),
        ('{"note":":1.50","price": -0.10e3}', "-0.10e3"),
        ('{"price":{"net":1.50,"all":[2.50]}}', '{"net":1.50,"all":[2.5]}'),
        ('{"price":0.0001}', "0.0001"),
        ('{"price":12345678.5}', "12345678.5"),
        ('{"price":49.0}', "49.0"),
        ('{"price":"{\\"a\\": 1.50}","x":1.50}', '{"a": 1.50}'),
        ('{"price":false}', "false"),
    ],
)
def test_fields_come_from_the_top_level(spark, text, price):
    found = spark.createDataFrame([(text,)], "t string").select(field_texts("t", ["price"]).alias("f")).first()
    assert found["f"]["price"] == price


@pytest.mark.parametrize("job", [jobs.stream_ingest, jobs.streaming_bronze, jobs.streaming_silver, jobs.stream_late_corrections])
def test_streams_read_tables_in_part_files(spark, job):
    tables = os.path.join(data_root(), "sf0.001")
    parts = work_dir(spark, "test-parts")
    for name in ("raw_shop_events", "topic_messages"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    assert spark_rows(job(spark, parts)) == spark_rows(job(spark, tables))


def test_load_statistics_count_every_message(spark):
    tables = os.path.join(data_root(), "sf0.001")
    stats = jobs.stream_load_stats(spark, tables).first()
    refused = messages.ingest_rejects(spark, tables).count()
    everything = spark.read.parquet(f"{tables}/topic_messages.parquet").count()
    assert (stats["loaded_rows"], stats["rejected_rows"], stats["lag_messages"]) == (everything - refused, refused, 0)
    assert stats["committed_batches"] == 1


def test_second_load_leaves_earlier_rows(spark):
    folder = work_dir(spark, "test-loads")
    rows = topic_frame(spark, worked_messages())
    for load in ("a", "b"):
        landing.land_batch(rows, 0, f"{folder}/raw", f"{folder}/refused", load)
    assert landing.read_landed(spark, f"{folder}/raw").count() == 28


def test_publishing_keeps_every_event_once(spark):
    tables = os.path.join(data_root(), "sf0.001")
    target = f"{work_dir(spark, 'test-publish')}/messages"
    published = messages.publish_messages(spark, tables, target=target).count()
    refused = spark.read.parquet(f"{target}_quarantine").count()
    assert published + refused == spark.read.parquet(f"{tables}/outgoing_events.parquet").count()
    assert refused > 0


def test_first_export_repeats_its_window_after_a_crash(spark, monkeypatch):
    folder = work_dir(spark, "test-export")
    early, late = [paid(i, 60 * i) for i in range(4)], [paid(9, 400)]
    append = export.CheckpointLog.append

    def crash(self, records):
        if records[0][3] == "SUCCESS":
            raise OSError("lost connection")
        append(self, records)

    with monkeypatch.context() as patched:
        patched.setattr(export.CheckpointLog, "append", crash)
        first = export.run_export(spark, to_bronze(raw_frame(spark, early)), f"{folder}/target", f"{folder}/log")
    assert first.exit_code == 1
    bronze = to_bronze(raw_frame(spark, early + late))
    again = [export.run_export(spark, bronze, f"{folder}/target", f"{folder}/log") for _ in range(2)]
    assert [run.status for run in again] == ["SUCCESS"] * 2 and again[0].window_start == first.window_start
    ids = [row["event_id"] for row in spark.read.parquet(f"{folder}/target").collect()]
    assert sorted(ids) == ["e0", "e1", "e2", "e3", "e9"]


def test_repeated_batch_changes_nothing(spark):
    layers = StreamedLayers(spark, work_dir(spark, "test-repeat"))
    layers.apply(raw_frame(spark, [paid(1, 0), paid(2, 60)]), 0)
    for _ in range(2):
        layers.apply(raw_frame(spark, [paid(1, 300), paid(1, 30)]), 1)
        revenue = layers.gold()["gold_revenue_per_minute"].orderBy("metric_minute").collect()
        assert [(row["metric_minute"], row["paid_event_count"]) for row in revenue] == [(T0 + timedelta(minutes=at), 1) for at in (1, 5)]
        assert layers.gold()["gold_conversion_funnel"].count() == 2 and layers.silver().count() == 2


def test_ids_of_a_batch_are_not_sent_to_every_task(spark, monkeypatch):
    stored = to_bronze(raw_frame(spark, [paid(i, 60 * i) for i in range(6)])).selectExpr("*", "cast(right(event_id, 1) as bigint) div 2 as load_batch")
    batch = to_bronze(raw_frame(spark, [paid(i, 900) for i in (2, 3, 5, 8)]))
    known = streamed.known_ids(stored, batch)
    for limit, joins in ((0, "ShuffledHashJoin"), (3, "BroadcastHashJoin")):
        monkeypatch.setattr(streamed, "MAX_SENT_IDS", limit)
        found = streamed.versions_of(stored, known)
        assert sorted(row["event_id"] for row in found.collect()) == ["e2", "e3", "e5"]
        assert joins in found._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in known._jdf.queryExecution().executedPlan().toString()


def test_many_ids_keep_other_stored_versions_from_being_shuffled(spark, monkeypatch):
    stored_at = f"{work_dir(spark, 'test-filter')}/versions"
    rows = to_bronze(raw_frame(spark, [paid(i, 60 * i) for i in range(500)]))
    rows.selectExpr("*", "cast(substring(event_id, 2) as bigint) div 250 as load_batch").write.parquet(stored_at)
    stored, batch = spark.read.parquet(stored_at), to_bronze(raw_frame(spark, [paid(i, 90000) for i in (2, 3, 400, 800)]))
    monkeypatch.setattr(streamed, "MAX_SENT_IDS", 0)
    with streamed.batch_settings(spark):
        known = streamed.known_ids(stored, batch).persist()
        found = streamed.versions_of(stored, known)
        assert sorted(row["event_id"] for row in found.collect()) == ["e2", "e3", "e400"]
        plan = found._jdf.queryExecution().executedPlan().toString()
        known.unpersist()
    assert "might_contain" in plan and "Broadcast" not in plan


def test_small_batches_take_few_tasks_and_files(spark):
    folder = work_dir(spark, "test-batches")
    raw_frame(spark, [paid(i, 60 * i) for i in range(100)]).repartition(2).write.parquet(f"{folder}/landing")
    layers = StreamedLayers(spark, folder)
    landed = streamed.raw_from_files(spark, f"{folder}/landing", max_files=1)
    streamed.start_layer_stream(landed, layers, f"{folder}/_checkpoint", available_now=True).awaitTermination()
    assert len(spark.read.parquet(layers.versions_path).inputFiles()) == 2
    assert layers.silver().count() == 100


def test_tasks_that_list_stored_batches_stay_few(spark):
    layers = StreamedLayers(spark, work_dir(spark, "test-listing"))
    stored = raw_frame(spark, [paid(i, 60 * i) for i in range(40)]).selectExpr("*", "cast(substring(event_id, 2) as bigint) as load_batch")
    stored.coalesce(1).write.partitionBy("load_batch").parquet(layers.versions_path)
    spark.sparkContext.setJobGroup("test-listing", "a batch that follows 40 others")
    try:
        layers.apply(raw_frame(spark, [paid(3, 9000), paid(99, 0)]), 40)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs_run = spark.sparkContext.statusTracker()
    stages = [stage for job in jobs_run.getJobIdsForGroup("test-listing") for stage in jobs_run.getJobInfo(job).stageIds]
    assert max(info.numTasks for info in map(jobs_run.getStageInfo, stages) if info) < 20
    assert layers.silver().count() == 41
