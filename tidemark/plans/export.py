"""The checkpointed window export of bronze to the lakehouse table.

One run exports one half-open ingest window and then records it:

1. make sure the target exists and still has the export schema;
2. read the key's current checkpoint from the append-only history;
3. pick the window: ``[E, E + W)`` after a checkpoint ending at ``E``, else
   the first window ending one minute after the newest ingest minute;
4. write the window's rows as the target partition ``window_start`` in one
   commit, overwriting that partition only, so a rerun after a crash
   replaces the window instead of repeating it;
5. append a SUCCESS record with the window and its row count. An empty
   window writes nothing but is still recorded, so the checkpoint advances.

A failure before step 5 leaves the checkpoint as it was. Only the window
bounds and the row count (counted during the write with ``observe``) reach
the driver; the rows move from the Parquet scan to the target files on the
executors, with the window bounds pushed into the scan.

The target is a Parquet folder partitioned by ``window_start``, so the rows of a
window can be read and counted on their own.
"""

from __future__ import annotations

import uuid

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import export as ops
from tidemark.operators.dedup import to_silver
from tidemark.operators.normalize import to_bronze
from tidemark.schemas import CHECKPOINT_LOG_SCHEMA, CHECKPOINT_STATE_COLUMNS, EXPORT_SCHEMA
from tidemark.session import exists, use_utc, work_dir
from tidemark.sources.tables import read_checkpoint_log, read_raw

TARGET_SCHEMA = T.StructType(EXPORT_SCHEMA.fields + [T.StructField("window_start", T.TimestampNTZType())])


class SchemaDriftError(RuntimeError):
    """The target table's columns differ from the export schema."""


@dataclass
class ExportResult:
    status: str
    window_start: datetime | None
    window_end: datetime | None
    row_count: int | None
    exit_code: int
    error: str | None = None


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _now() -> datetime:
    """Current UTC time as a zoneless timestamp, whole seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


STARTED_SCHEMA = "job_name string, source_table string, target_table string, window_start timestamp_ntz, window_end timestamp_ntz"


class CheckpointLog:
    """An append-only checkpoint history stored as a Parquet folder.

    Records are never updated: recording a run appends a row with the next
    ``log_seq``, and the current state is derived from the history. One
    writer per key is assumed, as with any single-row checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def history(self) -> DataFrame:
        return _read_or_empty(self.spark, self.path, CHECKPOINT_LOG_SCHEMA)

    def state(self) -> DataFrame:
        return ops.checkpoint_state(self.history())

    def current(self, key: tuple[str, str, str]):
        """The key's current checkpoint row, or None (at most one row)."""
        rows = self.state().where(ops.key_filter(key)).limit(1).collect()
        return rows[0] if rows else None

    @property
    def _started(self) -> str:
        """Where first windows are noted before they are written; no part of the history."""
        return f"{self.path}/_started"

    def first_start(self, key: tuple[str, str, str]) -> tuple[datetime, datetime] | None:
        """The window that the key's first run has begun to write, if any."""
        row = _read_or_empty(self.spark, self._started, STARTED_SCHEMA).where(ops.key_filter(key)).orderBy("window_end").first()
        return (row["window_start"], row["window_end"]) if row else None

    def note_first_start(self, key: tuple[str, str, str], start: datetime, end: datetime) -> None:
        self.spark.createDataFrame([(*key, start, end)], STARTED_SCHEMA).write.mode("append").parquet(self._started)

    def next_seq(self) -> int:
        top = self.history().agg(F.max("log_seq").alias("m")).collect()[0]["m"]
        return (top or 0) + 1

    def append(self, records: list[tuple]) -> None:
        """Append records given as (key, start, end, status, row_count,
        updated_at) tuples, numbered after the current history."""
        first = self.next_seq()
        rows = [
            (first + i, *key, start, end, status, row_count, updated_at)
            for i, (key, start, end, status, row_count, updated_at) in enumerate(records)
        ]
        self.spark.createDataFrame(rows, CHECKPOINT_LOG_SCHEMA).write.mode("append").parquet(self.path)

    def append_frame(self, records: DataFrame) -> None:
        """Append records already in log form (one commit)."""
        records.select(*CHECKPOINT_LOG_SCHEMA.names).write.mode("append").parquet(self.path)


class LakehouseTable:
    """The export target: Parquet partitioned by ``window_start``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def ensure(self) -> None:
        """Create the table if absent; raise if its schema has drifted.

        The partition column exists only in storage and is left out of the
        comparison.
        """
        if not exists(self.spark, self.path):
            empty = self.spark.createDataFrame([], TARGET_SCHEMA)
            empty.write.mode("append").partitionBy("window_start").parquet(self.path)
            return
        missing, extra, changed = self.drift()
        if missing or extra or changed:
            raise SchemaDriftError(f"target {self.path} lacks the columns {missing}, has also {extra} and other types for {changed}")

    def drift(self) -> tuple[list[str], list[str], list[str]]:
        """Sorted names of the export columns that the target lacks, of its other
        columns, and of those whose type differs. A target without rows has none."""
        if not self.read().inputFiles():  # nothing but the empty table that ensure writes
            return [], [], []
        schema = self.spark.read.parquet(self.path).schema
        found = {f.name: f.dataType for f in schema if f.name != "window_start"}
        wanted = {f.name: f.dataType for f in EXPORT_SCHEMA}
        changed = [name for name in found.keys() & wanted.keys() if found[name] != wanted[name]]
        return sorted(wanted.keys() - found.keys()), sorted(found.keys() - wanted.keys()), sorted(changed)

    def read(self) -> DataFrame:
        return _read_or_empty(self.spark, self.path, TARGET_SCHEMA)

    def window(self, start: datetime) -> DataFrame:
        return self.read().where(F.col("window_start") == ops.ts_literal(start)).drop("window_start")

    def write_windows(self, rows: DataFrame) -> int:
        """Write rows carrying ``window_start``, replacing exactly the
        partitions they belong to, in one commit. Returns the row count,
        observed during the write."""
        observed = Observation(f"export_rows_{uuid.uuid4().hex[:12]}")
        counted = rows.observe(observed, F.count(F.lit(1)).alias("rows"))
        (
            counted.sortWithinPartitions("window_start", "ingested_at", "event_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("window_start")
            .parquet(self.path)
        )
        return int(observed.get.get("rows", 0))

    def window_counts(self) -> DataFrame:
        """Each window that holds rows, with their number and the span of their ingest times."""
        return self.read().groupBy("window_start").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )


def first_window(bronze: DataFrame, width: timedelta, as_of: datetime | None) -> tuple[datetime, datetime]:
    """The first window: ending one minute after the newest ingest minute, or
    at ``as_of`` cut to the minute when the source is empty."""
    row = ops.first_window_bounds(bronze, width).collect()[0]
    if row["window_end"] is not None:
        return row["window_start"], row["window_end"]
    end = (as_of or _now()).replace(second=0, microsecond=0)
    return end - width, end


def choose_window(
    log: CheckpointLog,
    bronze: DataFrame,
    key: tuple[str, str, str],
    width: timedelta,
    as_of: datetime | None,
) -> tuple[datetime, datetime]:
    current = log.current(key)
    if current is not None and current["last_success_end"] is not None:
        start = current["last_success_end"]
        return start, start + width
    # Without a checkpoint, the window depends on the newest row. A first run that
    # was cut off has noted its window, which is taken again whatever landed since.
    window = log.first_start(key)
    if window is None:
        window = first_window(bronze, width, as_of)
    return window


def run_export(
    spark: SparkSession,
    bronze: DataFrame,
    target: str,
    log_path: str,
    key: tuple[str, str, str] = ops.EXPORT_KEY,
    width: timedelta = ops.DEFAULT_WINDOW,
    as_of: datetime | None = None,
    complete_until: datetime | None = None,
) -> ExportResult:
    """One export run: one window written and recorded (see module doc).

    ``complete_until`` holds back a window ending after it, so rows still
    arriving for that window are not skipped: nothing is written and the
    checkpoint stays. Errors are returned as a FAILED result with exit code
    1, and the checkpoint is left as it was. A target whose columns differ from
    the export's is REFUSED, also with exit code 1.
    """
    use_utc(spark)
    log = CheckpointLog(spark, log_path)
    table = LakehouseTable(spark, target)
    start = end = None
    try:
        table.ensure()
        start, end = choose_window(log, bronze, key, width, as_of)
        if complete_until is not None and end > complete_until:
            return ExportResult("HELD", start, end, None, 0)
        if log.current(key) is None and log.first_start(key) is None:
            log.note_first_start(key, start, end)
        rows = ops.window_rows(bronze, start, end).withColumn("window_start", ops.ts_literal(start))
        count = table.write_windows(rows)
        stamp = as_of or _now()
        log.append([(key, start, end, "SUCCESS", count, stamp)])
        return ExportResult("SUCCESS", start, end, count, 0)
    except SchemaDriftError as drift:
        return ExportResult("REFUSED", start, end, None, 1, str(drift))
    except Exception as error:  # any failure keeps the checkpoint where it was
        if start is not None:
            _record_failure(log, key, start, end)
        return ExportResult("FAILED", start, end, None, 1, f"{type(error).__name__}: {error}")


def _record_failure(log: CheckpointLog, key: tuple[str, str, str], start: datetime, end: datetime) -> None:
    """Note a failed attempt in the history for monitoring. FAILED rows never
    move the checkpoint, so if even this write fails the run is still safe
    to retry."""
    try:
        log.append([(key, start, end, "FAILED", None, _now())])
    except Exception:  # the run already failed; its retry does not depend on this row
        pass


def run_backfill(
    spark: SparkSession,
    bronze: DataFrame,
    target: str,
    log_path: str,
    key: tuple[str, str, str] = ops.EXPORT_KEY,
    width: timedelta = ops.DEFAULT_WINDOW,
    windows_per_commit: int = 288,
    as_of: datetime | None = None,
) -> list[ExportResult]:
    """Export all of bronze in consecutive windows, from the key's checkpoint
    or else the earliest ingest minute, until the window holding the newest
    row is written.

    Windows are handled ``windows_per_commit`` at a time (a day of 5-minute
    windows by default): one Spark job tags each row with its window and
    writes all of them, then one append records every window of the batch,
    empty ones included. A rerun after a failure resumes from the last
    recorded window and rewrites only unrecorded windows.
    """
    use_utc(spark)
    log = CheckpointLog(spark, log_path)
    table = LakehouseTable(spark, target)
    table.ensure()
    bounds = bronze.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).collect()[0]
    if bounds["hi"] is None:
        return []
    current = log.current(key)
    if current is not None and current["last_success_end"] is not None:
        origin = current["last_success_end"]
    else:
        origin = bounds["lo"].replace(second=0, microsecond=0)
    if origin > bounds["hi"]:
        return []
    step = int(width.total_seconds())
    total = int((bounds["hi"] - origin).total_seconds() // step) + 1
    results: list[ExportResult] = []
    for first in range(0, total, windows_per_commit):
        count = min(windows_per_commit, total - first)
        lo = origin + first * width
        hi = lo + count * width
        rows = ops.window_rows(bronze, lo, hi).withColumn(
            "window_start", ops.assign_window("ingested_at", origin, width)
        )
        # Range-partition by time so each write task covers one or two
        # windows: files stay few and large instead of one per task and
        # window, and a busy window is split over several tasks.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        table.write_windows(rows.repartitionByRange(tasks, "window_start", "ingested_at", "event_id"))
        stamp = as_of or _now()
        written = (
            table.read()
            .where((F.col("window_start") >= ops.ts_literal(lo)) & (F.col("window_start") < ops.ts_literal(hi)))
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        windows = spark.range(count).select(
            F.timestamp_add("SECOND", F.col("id") * step, ops.ts_literal(lo)).alias("window_start"),
            F.col("id").alias("i"),
        )
        per_window = windows.join(written, "window_start", "left").select(
            "i",
            "window_start",
            (F.col("window_start") + ops.interval(width)).alias("window_end"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        )
        base = log.next_seq()
        job, source, target_name = key
        records = per_window.select(
            (F.lit(base) + F.col("i")).cast("bigint").alias("log_seq"),
            F.lit(job).alias("job_name"),
            F.lit(source).alias("source_table"),
            F.lit(target_name).alias("target_table"),
            F.col("window_start").alias("last_success_start"),
            F.col("window_end").alias("last_success_end"),
            F.lit("SUCCESS").alias("status"),
            "row_count",
            ops.ts_literal(stamp).alias("updated_at"),
        )
        log.append_frame(records)
        results.append(ExportResult("SUCCESS", lo, hi, None, 0))
    return results


def record_checkpoint(
    spark: SparkSession,
    log_path: str,
    key: tuple[str, str, str],
    start: datetime,
    end: datetime,
    row_count: int | None,
    status: str = "SUCCESS",
    as_of: datetime | None = None,
) -> DataFrame:
    """Record a finished run (append to the history) and return the state
    afterwards. A successful run becomes its key's checkpoint; a failed one changes
    none. Recording the same record twice gives the same state."""
    log = CheckpointLog(spark, log_path)
    before = log.history()
    stamp = as_of or _now()
    log.append([(key, start, end, status, row_count, stamp)])
    if status != "SUCCESS":
        return ops.checkpoint_state(before)
    record = spark.createDataFrame(
        [(*key, start, end, status, row_count, stamp)],
        T.StructType([f for f in CHECKPOINT_LOG_SCHEMA.fields if f.name in CHECKPOINT_STATE_COLUMNS]),
    )
    return ops.state_after(before, record, key)


# Jobs over a tables folder that only read.


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return to_bronze(read_raw(spark, tables_dir))


def export_window(
    spark: SparkSession, tables_dir: str, width: timedelta = ops.DEFAULT_WINDOW, as_of: datetime | None = None
) -> DataFrame:
    """Rows of the first export window (no checkpoint yet), in export order."""
    bronze = _bronze(spark, tables_dir)
    start, end = first_window(bronze, width, as_of)
    return ops.in_export_order(ops.window_rows(bronze, start, end))


def ingest_window_scan(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = datetime(2026, 5, 4, 12, 0, 0),
    end: datetime = datetime(2026, 5, 4, 12, 5, 0),
) -> DataFrame:
    """Bronze rows ingested in ``[start, end)``, in export order."""
    return ops.in_export_order(ops.window_rows(_bronze(spark, tables_dir), start, end))


def export_checkpoint_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current checkpoint of every key of the checkpoint history."""
    use_utc(spark)
    return ops.checkpoint_state(read_checkpoint_log(spark, tables_dir))


def export_next_window(spark: SparkSession, tables_dir: str, width: timedelta = ops.DEFAULT_WINDOW) -> DataFrame:
    use_utc(spark)
    return ops.next_windows(read_checkpoint_log(spark, tables_dir), width)


def export_uncovered_rows(
    spark: SparkSession, tables_dir: str, key: tuple[str, str, str] = ops.EXPORT_KEY
) -> DataFrame:
    """Bronze rows no successful window of the export key covers."""
    bronze = _bronze(spark, tables_dir)
    windows = ops.covered_windows(read_checkpoint_log(spark, tables_dir), key)
    bounds = windows.agg(F.min("w_start").alias("a"), F.max("w_end").alias("b")).collect()[0]
    return ops.with_reason(ops.uncovered_rows(bronze, windows), bounds["a"], bounds["b"])


def export_window_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that gained or lost source rows since they were exported."""
    bronze = _bronze(spark, tables_dir)
    layers = {"dwh.bronze_events": bronze, "dwh.silver_events": to_silver(bronze)}
    return ops.window_audit(read_checkpoint_log(spark, tables_dir), layers)


# Jobs over a tables folder that write into a fresh folder of their own.


def export_backfill(spark: SparkSession, tables_dir: str, target: str | None = None, log_path: str | None = None) -> DataFrame:
    """Export all of bronze in consecutive 5-minute windows into ``target``
    (a fresh folder by default) and return the exported rows with their
    ``window_start``."""
    bronze = _bronze(spark, tables_dir)
    if target is None or log_path is None:
        folder = work_dir(spark, "export-backfill")
        target = target or f"{folder}/lakehouse_raw_events"
        log_path = log_path or f"{folder}/export_checkpoint_log"
    run_backfill(spark, bronze, target, log_path)
    return LakehouseTable(spark, target).read()


def lakehouse_snapshots(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Backfill the lakehouse table and list what it stores for each window with rows."""
    if target is None:
        folder = work_dir(spark, "lakehouse-snapshots")
        target = f"{folder}/lakehouse_raw_events"
        log_path = f"{folder}/export_checkpoint_log"
    else:
        log_path = f"{target}_checkpoint_log"
    run_backfill(spark, _bronze(spark, tables_dir), target, log_path)
    return LakehouseTable(spark, target).window_counts()


def main(argv: list[str] | None = None) -> int:
    """Run one export window from the command line; returns the exit code.

    ``python -m tidemark.plans.export --bronze PATH --target PATH --log PATH``
    reads bronze (a Parquet table, possibly partitioned by ingest date),
    exports the next window and records it. Exit code 0 on success or an
    empty or held window, 1 on failure with the checkpoint unchanged.
    """
    import argparse

    from tidemark.session import build_session

    parser = argparse.ArgumentParser(description="Export one ingest window of bronze to the lakehouse table.")
    parser.add_argument("--bronze", required=True, help="bronze table folder")
    parser.add_argument("--target", required=True, help="lakehouse table folder")
    parser.add_argument("--log", required=True, help="checkpoint history folder")
    parser.add_argument("--window-minutes", type=int, default=5)
    parser.add_argument("--complete-until", default=None, help="hold windows ending after this UTC time")
    args = parser.parse_args(argv)
    spark = build_session()
    bronze = spark.read.parquet(args.bronze)
    until = datetime.fromisoformat(args.complete_until) if args.complete_until else None
    result = run_export(
        spark, bronze, args.target, args.log, width=timedelta(minutes=args.window_minutes), complete_until=until
    )
    print(result)
    return result.exit_code


if __name__ == "__main__":
    raise SystemExit(main())
