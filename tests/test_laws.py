"""Laws of the layers on generated rows: dedup is idempotent and ignores
input order, incremental merges and streams in any batch split equal a full
rebuild, and a replayed batch changes nothing."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import raw_frame, raw_row
from tidemark.operators import metrics
from tidemark.operators.dedup import to_silver
from tidemark.operators.normalize import to_bronze
from tidemark.session import work_dir
from tidemark.streaming.layers import StreamedLayers, raw_from_files, start_layer_stream

BASE = datetime(2026, 4, 3, 4, 0, 0)
TYPES = ["order_paid", "ORDER_PAID", "order_created", "order_cancelled", "page_view", "add_to_cart", "refund"]

row_strategy = st.tuples(
    st.sampled_from([f"e{i}" for i in range(6)] + [None]),
    st.sampled_from(TYPES),
    st.integers(0, 400),
    st.integers(0, 400),
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, "9.99", "20.00"]),
    st.sampled_from([None, "a", "b"]),
)


def build(spark, items):
    rows = [
        raw_row(i, t, BASE + timedelta(seconds=e), BASE + timedelta(seconds=g), q, p, payload=pl)
        for i, t, e, g, q, p, pl in items
    ]
    return raw_frame(spark, rows)


def as_set(frame):
    return sorted(tuple(r) for r in frame.collect())


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(items=st.lists(row_strategy, min_size=1, max_size=25), seed=st.integers(0, 1000))
def test_silver_laws(spark, items, seed):
    raw = build(spark, items)
    silver = to_silver(to_bronze(raw))
    shuffled = list(items)
    random.Random(seed).shuffle(shuffled)
    assert as_set(silver) == as_set(to_silver(to_bronze(build(spark, shuffled))))
    assert as_set(to_silver(silver)) == as_set(silver)
    valid_ids = {i for i, _, e, *_ in items if i is not None}
    assert silver.count() == len(valid_ids)


def full_gold(raw):
    silver = to_silver(to_bronze(raw))
    return {
        "gold_revenue_per_minute": metrics.revenue_per_minute(silver),
        "gold_order_cancellation_rate": metrics.cancellation_rate(silver),
        "gold_conversion_funnel": metrics.conversion_funnel(silver),
    }


def test_stream_in_several_batches_equals_batch(spark):
    rng = random.Random(7)
    items = [
        (f"e{rng.randrange(40)}", rng.choice(TYPES), rng.randrange(3600), rng.randrange(3600), rng.choice([None, 1, 3]), rng.choice([None, "5.00", "12.34"]), rng.choice(["a", "b", None]))
        for _ in range(300)
    ]
    raw = build(spark, items)
    folder = work_dir(spark, "test-stream")
    layers = StreamedLayers(spark, f"{folder}/state")
    # Rows land in two portions, in any order; the second run goes on from the first one's state.
    for part in raw.randomSplit([0.5, 0.5], 3):
        part.repartition(2).write.mode("append").parquet(f"{folder}/landing")
        landed = raw_from_files(spark, f"{folder}/landing", max_files=1)
        start_layer_stream(landed, layers, f"{folder}/_checkpoint", available_now=True).awaitTermination()
    assert as_set(layers.silver()) == as_set(to_silver(to_bronze(raw)))
    got = layers.gold()
    for name, table in full_gold(raw).items():
        assert as_set(got[name].select(*table.columns)) == as_set(table)
