"""Export windows, the checkpoint history and export conformance.

The export copies bronze to the lakehouse table one half-open ingest window
``[start, end)`` at a time. Its checkpoint is an append-only history; the
current checkpoint of a key (job, source table, target table) is its SUCCESS
row with the greatest ``log_seq``, so a failed attempt never moves it. These
functions are pure DataFrame transformations; the job that writes lives in
:mod:`tidemark.plans.export`.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import minute_of
from tidemark.schemas import CHECKPOINT_KEY, CHECKPOINT_STATE_COLUMNS, RAW_COLUMNS

DEFAULT_WINDOW = timedelta(minutes=5)

# The export's own checkpoint key: job name, source table, target table.
EXPORT_KEY = ("lakehouse_export", "dwh.bronze_events", "lakehouse.raw_events")


def interval(delta: timedelta) -> Column:
    return F.expr(f"INTERVAL {int(delta.total_seconds())} SECONDS")


def ts_literal(value: datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def conform_export(bronze: DataFrame) -> DataFrame:
    """The sixteen bronze columns with price as a double (NULL stays NULL)."""
    return bronze.select(
        *[F.col(c).cast("double").alias(c) if c == "price" else F.col(c) for c in RAW_COLUMNS]
    )


def window_rows(bronze: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Bronze rows with ``start <= ingested_at < end`` in export form.

    Both bounds are literals, so they reach the Parquet scan as pushed
    filters (and prune an ingest-date partitioning when the table has one).
    """
    inside = (F.col("ingested_at") >= ts_literal(start)) & (F.col("ingested_at") < ts_literal(end))
    if "ingest_date" in bronze.columns:
        # Stored bronze is partitioned by ingest date: the same bounds on the
        # partition column skip every other day's folders.
        last_day = (end - timedelta(microseconds=1)).date()
        inside = inside & (F.col("ingest_date") >= F.lit(start.date())) & (F.col("ingest_date") <= F.lit(last_day))
    return conform_export(bronze.where(inside))


def in_export_order(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.col("ingested_at").asc_nulls_last(), F.col("event_id").asc_nulls_last())


def first_window_bounds(bronze: DataFrame, width: timedelta = DEFAULT_WINDOW) -> DataFrame:
    """One row: the first window, ending one minute after the newest ingest
    minute (``window_end`` NULL for an empty source)."""
    newest = bronze.agg(F.max("ingested_at").alias("max_ingested_at"))
    end = minute_of("max_ingested_at") + F.expr("INTERVAL 1 MINUTE")
    return newest.select((end - interval(width)).alias("window_start"), end.alias("window_end"))


def checkpoint_state(log: DataFrame) -> DataFrame:
    """Current checkpoint per key: its SUCCESS row with the greatest
    ``log_seq``. A partial aggregate per key, so a long history never sits
    in one task."""
    success = log.where(F.col("status") == "SUCCESS")
    latest = success.groupBy(*CHECKPOINT_KEY).agg(
        F.max_by(F.struct(*[c for c in CHECKPOINT_STATE_COLUMNS if c not in CHECKPOINT_KEY]), "log_seq").alias("_s")
    )
    return latest.select(
        *CHECKPOINT_KEY,
        *[F.col(f"_s.{c}").alias(c) for c in CHECKPOINT_STATE_COLUMNS if c not in CHECKPOINT_KEY],
    )


def next_windows(log: DataFrame, width: timedelta = DEFAULT_WINDOW) -> DataFrame:
    """For each key with a current checkpoint ending at E: ``[E, E + W)``."""
    state = checkpoint_state(log).where(F.col("last_success_end").isNotNull())
    return state.select(
        *CHECKPOINT_KEY,
        F.col("last_success_end").alias("window_start"),
        (F.col("last_success_end") + interval(width)).alias("window_end"),
    )


def key_filter(key: tuple[str, str, str]) -> Column:
    job, source, target = key
    return (F.col("job_name") == job) & (F.col("source_table") == source) & (F.col("target_table") == target)


def state_after(log: DataFrame, record: DataFrame, key: tuple[str, str, str]) -> DataFrame:
    """Checkpoint state once ``record`` (one row in state form) is recorded:
    the record for its key, every other key as before."""
    others = checkpoint_state(log).where(~key_filter(key))
    return others.unionByName(record.select(*CHECKPOINT_STATE_COLUMNS))


def assign_window(ts: str, origin: datetime, width: timedelta) -> Column:
    """Start of the window of ``width`` holding ``ts``, counting from
    ``origin``: ``origin + floor((ts - origin) / W) * W``."""
    step = int(width.total_seconds())
    offset = F.timestamp_diff("SECOND", ts_literal(origin), F.col(ts))
    index = F.floor(offset / F.lit(step))
    return F.timestamp_add("SECOND", index * step, ts_literal(origin))


def covered_windows(log: DataFrame, key: tuple[str, str, str] = EXPORT_KEY) -> DataFrame:
    """The key's successful, non-empty windows as ``w_start``, ``w_end``."""
    return log.where(
        key_filter(key)
        & (F.col("status") == "SUCCESS")
        & F.col("last_success_start").isNotNull()
        & F.col("last_success_end").isNotNull()
        & (F.col("last_success_start") < F.col("last_success_end"))
    ).select(F.col("last_success_start").alias("w_start"), F.col("last_success_end").alias("w_end"))


def _hour(c: Column) -> Column:
    return F.date_trunc("hour", c).cast("timestamp_ntz")


def uncovered_rows(bronze: DataFrame, windows: DataFrame) -> DataFrame:
    """Bronze rows that no window of ``windows`` covers.

    The range test is an anti join on an hour bucket plus the interval
    condition: each window is expanded to the hours it touches, so the join
    is an equi-join (no cross product), a row is dropped once however the
    windows overlap, and adaptive execution can split the hot hours of
    bronze or broadcast the small window side after measuring it.
    """
    buckets = windows.select(
        "w_start",
        "w_end",
        F.explode(F.sequence(_hour(F.col("w_start")), _hour(F.col("w_end")), F.expr("INTERVAL 1 HOUR"))).alias("bucket"),
    )
    rows = bronze.select("event_id", "event_type", "ingested_at").withColumn("bucket", _hour(F.col("ingested_at")))
    return rows.join(
        buckets,
        (rows["bucket"] == buckets["bucket"])
        & (rows["ingested_at"] >= buckets["w_start"])
        & (rows["ingested_at"] < buckets["w_end"]),
        "left_anti",
    ).drop("bucket")


def window_audit(log: DataFrame, layers: dict[str, DataFrame]) -> DataFrame:
    """Each successful window's recorded row count against its source's rows now.

    ``layers`` has the source tables by the name that the history uses. A window
    without both bounds, or of another source, has no ``source_rows``. Source
    rows are counted by ingest time first; the counts then meet the windows of
    their hour, as in :func:`uncovered_rows`.
    """
    windows = log.where(F.col("status") == "SUCCESS").select(
        "log_seq",
        "job_name",
        "source_table",
        "target_table",
        F.col("last_success_start").alias("window_start"),
        F.col("last_success_end").alias("window_end"),
        F.col("row_count").alias("recorded_rows"),
    )
    counts = [
        table.where(F.col("ingested_at").isNotNull())
        .groupBy(F.lit(name).alias("layer"), F.col("ingested_at").alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
        for name, table in layers.items()
    ]
    landed = reduce(DataFrame.unionByName, counts).withColumn("bucket", _hour(F.col("at")))
    hours = F.sequence(_hour(F.col("window_start")), _hour(F.col("window_end")), F.expr("INTERVAL 1 HOUR"))
    buckets = windows.where("window_start < window_end").select(
        "log_seq", F.col("source_table").alias("layer"), "window_start", "window_end", F.explode(hours).alias("bucket")
    )
    inside = (F.col("at") >= F.col("window_start")) & (F.col("at") < F.col("window_end"))
    found = landed.join(buckets, ["layer", "bucket"]).where(inside).groupBy("log_seq").agg(F.sum("n").alias("found"))
    known = F.col("source_table").isin(*layers) & F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    return (
        windows.join(found, "log_seq", "left")
        .withColumn("source_rows", F.when(known, F.coalesce("found", F.lit(0))))
        .drop("found")
        .withColumn("difference", F.col("source_rows") - F.col("recorded_rows"))
    )


def with_reason(missing: DataFrame, first_start: datetime | None, last_end: datetime | None) -> DataFrame:
    """Label uncovered rows: before every covered time, after it, or in a gap."""
    t = F.col("ingested_at")
    if first_start is None:
        reason = F.lit("before_first_window")
    else:
        reason = (
            F.when(t < ts_literal(first_start), F.lit("before_first_window"))
            .when(t >= ts_literal(last_end), F.lit("after_last_window"))
            .otherwise(F.lit("gap"))
        )
    return missing.select("event_id", "event_type", "ingested_at", reason.alias("reason"))
