"""Messages appended to a stored topic get gapless offsets in ingest order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from table_rows import spark_rows

from tidemark.operators import publish
from tidemark.plans import messages
from tidemark.schemas import TOPIC_SCHEMA
from tidemark.session import work_dir
from tidemark.sources.tables import read_outgoing


def _topic(spark, ends):
    """A stored topic with two made-up messages at the end of each partition."""
    path = f"{work_dir(spark, 'test-topic')}/messages"
    rows = [(p, end - back, "old", "{}", "shop_events", None) for p, end in ends.items() for back in (0, 1)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(path)
    return path


@pytest.mark.parametrize("ends", [{}, {3: 41}, {0: 9, 1: 100000, 5: 7}])
def test_offsets_go_on_without_gaps_in_ingest_order(spark, tables_small, ends):
    path = _topic(spark, ends)
    before = spark_rows(spark.read.parquet(path))
    events = read_outgoing(spark, tables_small).repartition(7)
    appended = messages.append_to_topic(events, path)
    rows = appended.collect()

    want = publish.publish_messages(events, keep=("ingested_at",))
    assert spark_rows(appended.select("msg_key", "msg_value")) == spark_rows(want.drop("ingested_at"))
    found = {}
    for row in rows:
        found.setdefault(row["topic_partition"], []).append(row["msg_offset"])
    ends = ends or {0: -1}
    assert found.keys() == ends.keys()
    for partition, offsets in found.items():
        assert sorted(offsets) == list(range(ends[partition] + 1, ends[partition] + 1 + len(offsets)))
    assert len({(r["msg_key"], r["topic_partition"]) for r in rows}) == len({r["msg_key"] for r in rows})

    timed = appended.withColumn("at", F.get_json_object("msg_value", "$.ingested_at")).collect()
    for partition in found:
        times = [r["at"] for r in sorted(timed, key=lambda r: r["msg_offset"]) if r["topic_partition"] == partition]
        assert times == sorted(times)

    stored = spark.read.parquet(path)
    assert spark_rows(stored.where(F.col("msg_key") == "old")) == before
    assert spark_rows(stored.where(F.col("msg_key") != "old").select(*appended.columns)) == spark_rows(appended)


def test_ranges_of_one_instant_are_numbered_on(spark):
    """All messages have one time and one key's share is large; many small ranges."""
    rows = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("msg_key"),
        F.col("id").cast("string").alias("msg_value"),
        F.lit(0).alias("at"),
    )
    path = f"{work_dir(spark, 'test-ranges')}/placed"
    # A fixed number of ranges keeps small ones from being merged.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        publish.in_topic_order(rows, [0, 1], "at").write.parquet(path)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    placed = spark.read.parquet(path)
    assert placed.select(F.shiftright("place", 33)).distinct().count() > 2
    numbered = publish.with_offsets(placed, {0: 10, 1: 20})
    for partition, begin in ((0, 10), (1, 20)):
        offsets = sorted(r[0] for r in numbered.where(F.col("topic_partition") == partition).select("msg_offset").collect())
        assert offsets == list(range(begin, begin + len(offsets)))


def test_no_events_append_nothing(spark, tables_small):
    path = _topic(spark, {0: 5})
    none = read_outgoing(spark, tables_small).limit(0)
    assert messages.append_to_topic(none, path).collect() == []
    assert spark.read.parquet(path).count() == 2
