"""Data-quality checks, counts and freshness.

A check passes when it finds nothing; checks only report and never remove
rows from the tables they read. Every check is an aggregate that Spark
combines map-side before its shuffle, so a hot key or value costs one row per
map task, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import minute_of
from tidemark.schemas import EVENT_TYPES, STATUSES

# Columns copied from a failing row by the not-null check.
NOT_NULL_ROW_COLUMNS = ["event_id", "event_type", "event_time", "ingested_at", "raw_payload"]

# Freshness limits on the newest ingest time, in seconds: warn above 30
# minutes, error above 120 minutes.
FRESHNESS_WARN_SECONDS = 1800
FRESHNESS_ERROR_SECONDS = 7200

ACCEPTED_VALUES = {"event_type": EVENT_TYPES, "status": STATUSES}

# Declared checks of each model, as (kind, column).
COLUMN_CHECKS = {
    "bronze_events": [
        ("not_null", "event_id"),
        ("not_null", "event_time"),
        ("accepted_values", "event_type"),
        ("accepted_values", "status"),
    ],
    "silver_events": [("not_null", "event_id"), ("unique", "event_id")],
}


def not_null_failures(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Failing rows of the three not-null checks: one row per (row, column)
    that is NULL, repeats kept."""

    def failing(table: DataFrame, model: str, column: str) -> DataFrame:
        return table.where(F.col(column).isNull()).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            *NOT_NULL_ROW_COLUMNS,
        )

    return (
        failing(bronze, "bronze_events", "event_id")
        .unionByName(failing(bronze, "bronze_events", "event_time"))
        .unionByName(failing(silver, "silver_events", "event_id"))
    )


def repeated_keys(table: DataFrame, key: str = "event_id") -> DataFrame:
    """Non-null keys occurring in more than one row, with their row count."""
    counts = table.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return counts.where(F.col("row_count") > 1)


def offending_values(bronze: DataFrame) -> DataFrame:
    """Distinct non-null values outside the accepted lists, with row counts.

    Comparison is exact, so padded or unknown values fail; NULL passes.
    """
    parts = [
        bronze.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(column).alias("column_name"), "value", "row_count")
        for column, accepted in ACCEPTED_VALUES.items()
    ]
    return parts[0].unionByName(parts[1])


def check_names(model: str) -> list[str]:
    return [f"{kind}_{model}_{column}" for kind, column in COLUMN_CHECKS[model]]


def _report(totals: DataFrame, model: str) -> DataFrame:
    """One row for each column check of a model; ``totals`` has one row with
    their failure counts as columns ``f0``, ``f1`` and so on."""
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("bigint").alias("failures"),
        )
        for i, (name, (_, column)) in enumerate(zip(check_names(model), COLUMN_CHECKS[model]))
    ]
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return totals.select(F.inline(F.array(*rows))).withColumn("status", status)


def bronze_checks(bronze: DataFrame) -> DataFrame:
    """The four column checks on bronze, from one scan.

    Rows are first counted by their offending type and status. Accepted values
    count as NULL there, so this leaves few rows to compare.
    """
    offending = [
        F.when(~F.col(column).isin(*accepted), F.col(column)).alias(column) for column, accepted in ACCEPTED_VALUES.items()
    ]
    per_value = bronze.select("event_id", "event_time", *offending).groupBy(*ACCEPTED_VALUES).agg(
        F.count_if(F.col("event_id").isNull()).alias("no_id"),
        F.count_if(F.col("event_time").isNull()).alias("no_time"),
    )
    totals = per_value.agg(
        F.sum("no_id").alias("f0"),
        F.sum("no_time").alias("f1"),
        F.count_distinct("event_type").alias("f2"),
        F.count_distinct("status").alias("f3"),
    )
    return _report(totals, "bronze_events")


def silver_checks(silver: DataFrame) -> DataFrame:
    """The two column checks on silver, from its row counts per id."""
    per_id = silver.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_id.agg(
        F.sum(F.when(F.col("event_id").isNull(), F.col("n"))).alias("f0"),
        F.count_if(F.col("event_id").isNotNull() & (F.col("n") > 1)).alias("f1"),
    )
    return _report(totals, "silver_events")


def quality_report(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Pass or fail for each of the six declared column checks."""
    return bronze_checks(bronze).unionByName(silver_checks(silver))


def source_freshness(raw: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Age of the newest ``ingested_at`` against the warn and error limits.

    ``as_of`` defaults to the current UTC time. Limits are strict: exactly 30
    minutes passes. An empty table is an error.
    """
    as_of_col = (as_of if as_of is not None else F.localtimestamp()).cast("timestamp_ntz")
    newest = raw.agg(F.max("ingested_at").alias("max_ingested_at"))
    age = F.timestamp_diff("SECOND", F.col("max_ingested_at"), F.col("as_of"))
    return (
        newest.select(as_of_col.alias("as_of"), "max_ingested_at")
        .withColumn("age_seconds", age.cast("bigint"))
        .withColumn(
            "status",
            F.when(F.col("age_seconds").isNull(), F.lit("error"))
            .when(F.col("age_seconds") > FRESHNESS_ERROR_SECONDS, F.lit("error"))
            .when(F.col("age_seconds") > FRESHNESS_WARN_SECONDS, F.lit("warn"))
            .otherwise(F.lit("pass")),
        )
    )


def high_water_mark(bronze: DataFrame) -> DataFrame:
    """Newest ``ingested_at``, the first export window's end and how many rows
    carry the newest time.

    Rows are first counted per ingest time (a partial aggregate whose output
    is bounded by the number of distinct seconds), then the newest time and
    its count are read off that small result.
    """
    per_time = bronze.where(F.col("ingested_at").isNotNull()).groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    newest = per_time.agg(
        F.max("ingested_at").alias("max_ingested_at"),
        F.max_by("n", "ingested_at").alias("rows_at_max"),
    )
    return newest.select(
        "max_ingested_at",
        (minute_of("max_ingested_at") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        F.coalesce(F.col("rows_at_max"), F.lit(0)).cast("bigint").alias("rows_at_max"),
    )


def approx_layer_ids(layer: str, table: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-null ids.

    The sketch is merged map-side, so its cost does not grow with the number
    of ids; ``rsd`` 0.01 keeps the relative error well inside 5%.
    """
    return table.agg(
        F.lit(layer).alias("layer"),
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("event_id", rsd).cast("double").alias("estimated_distinct_ids"),
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Event ids with more than one raw row, their row count and the number of
    distinct versions (type, event time, ingest time and payload, a NULL
    payload being a value)."""
    version = F.struct("event_type", "event_time", "ingested_at", "raw_payload")
    per_id = raw.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(version).alias("distinct_versions"),
    )
    return per_id.where(F.col("row_count") > 1).select(
        "event_id",
        F.col("row_count").cast("bigint"),
        F.col("distinct_versions").cast("bigint"),
    )


# An event counts as late when its event time is more than this many
# seconds before its ingest time.
LATE_AFTER_SECONDS = 60


def ingest_lag_summary(bronze: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per ingest minute: rows landed, rows whose event time lags the ingest
    time by more than ``late_after_seconds`` (they restate earlier metric
    minutes), rows stamped ahead of their ingest time (producer clock skew)
    and the largest lag in seconds. One partial aggregate on the minute."""
    lag = F.timestamp_diff("SECOND", F.col("event_time"), F.col("ingested_at"))
    timed = bronze.where(F.col("ingested_at").isNotNull() & F.col("event_time").isNotNull())
    return timed.groupBy(minute_of("ingested_at").alias("ingest_minute")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_after_seconds).alias("late_rows"),
        F.count_if(lag < 0).alias("ahead_rows"),
        F.max(lag).cast("bigint").alias("max_lag_seconds"),
    )
