"""Row-limited loads and their log, on a made-up topic of several partitions."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from table_rows import spark_rows

from tidemark.plans import messages
from tidemark.session import work_dir
from tidemark.sources.tables import read_topic
from tidemark.schemas import TOPIC_SCHEMA
from tidemark.streaming import jobs, landing


def made_up_topic(spark, sizes, hours=1):
    """Partitions with so many messages each, every third of them unreadable."""
    start, good = datetime(2026, 5, 4, 6), '{"event_id":"e","event_type":"page_view","event_time":"2026-05-04T06:00:00Z","user_id":"u","session_id":"s","ingested_at":"2026-05-04T06:00:01Z"}'
    rows = [
        (partition, 100 * partition + i, "e", "ping" if i % 3 == 0 else good, "shop_events", start + timedelta(hours=hours) * i / size)
        for partition, size in enumerate(sizes)
        for i in range(size)
    ]
    columns = ["topic_partition", "msg_offset", "msg_key", "msg_value", "topic", "broker_time"]
    kinds = ", ".join(f"{name} {TOPIC_SCHEMA[name].dataType.simpleString()}" for name in columns)
    return spark.createDataFrame(rows, kinds).select(*TOPIC_SCHEMA.names)


def test_no_batch_takes_more_than_allowed_also_after_a_stop(spark):
    topic = made_up_topic(spark, [50, 7, 1])
    folder = work_dir(spark, "test-limited")
    paths = f"{folder}/raw", f"{folder}/refused", f"{folder}/checkpoint"
    landing.start_limited_load(topic.where("msg_offset % 100 < 20"), *paths, max_messages=11).wait()
    landing.start_limited_load(topic, *paths, max_messages=11).wait()
    before = landing.read_batch_log(spark, paths[0]).count()
    landing.start_limited_load(topic, *paths, max_messages=11).wait()  # finds nothing new
    log = sorted(landing.read_batch_log(spark, paths[0]).collect(), key=lambda row: row.load_batch)
    assert len(log) == before
    taken = {}
    for row in log:
        taken[row.load_batch] = taken.get(row.load_batch, 0) + row.loaded_rows + row.rejected_rows
        assert row.last_offset - row.first_offset + 1 == row.loaded_rows + row.rejected_rows
    assert max(taken.values()) <= 11 and sum(taken.values()) == 58
    for partition, size in enumerate([50, 7, 1]):
        ranges = [(row.first_offset, row.last_offset) for row in log if row.topic_partition == partition]
        assert ranges[0][0] == 100 * partition and ranges[-1][1] == 100 * partition + size - 1
        assert all(last + 1 == first for (_, last), (first, _) in zip(ranges, ranges[1:]))
    assert landing.read_landed(spark, paths[0]).count() == sum(row.loaded_rows for row in log) == 58 - 21
    stats = landing.load_stats(spark, paths[0], topic).first()
    assert tuple(stats) == (37, 21, len(taken), 0)
    assert landing.load_stats(spark, paths[0], made_up_topic(spark, [53, 7, 1, 2])).first().lag_messages == 5
    with pytest.raises(ValueError, match="more than 3 messages"):
        landing.plan_ranges(topic, f"{folder}/other", 3)


def test_every_batch_of_a_single_file_is_spread_over_tasks(spark, monkeypatch):
    folder = work_dir(spark, "test-spread")
    made_up_topic(spark, [60]).coalesce(1).write.parquet(f"{folder}/topic")
    land, tasks = landing.land_batch, []

    def counted(batch, *args):
        tasks.append(batch.select(F.spark_partition_id()).distinct().count())
        land(batch, *args)

    monkeypatch.setattr(landing, "land_batch", counted)
    paths = f"{folder}/raw", f"{folder}/refused", f"{folder}/checkpoint"
    landing.start_limited_load(spark.read.parquet(f"{folder}/topic"), *paths, max_messages=31).wait()
    assert len(tasks) == 2 and min(tasks) > 1


def test_log_of_the_whole_topic(spark, tables_small):
    log = jobs.stream_batch_log(spark, tables_small, 40).collect()
    refused = messages.ingest_rejects(spark, tables_small).count()
    total = read_topic(spark, tables_small).count()
    assert len(log) > total / 40
    assert (sum(row.loaded_rows for row in log), sum(row.rejected_rows for row in log)) == (total - refused, refused)


def test_hourly_runs_continue_each_other(spark, tmp_path):
    topic = made_up_topic(spark, [9, 4], hours=3)
    topic.write.parquet(f"{tmp_path}/topic_messages.parquet")
    found = spark_rows(jobs.scheduled_load_runs(spark, str(tmp_path)))
    at = [datetime(2026, 5, 4, hour) for hour in (7, 8, 9, 10)]
    assert found == sorted(
        [(at[0], 0, 2, 1, 3, 2), (at[1], 0, 2, 1, 6, 5), (at[2], 0, 2, 1, 9, 8), (at[3], 0, 0, 0, 9, 8)]
        + [(at[0], 1, 1, 1, 2, 101), (at[1], 1, 1, 0, 3, 102), (at[2], 1, 0, 1, 4, 103), (at[3], 1, 0, 0, 4, 103)]
    )
