"""Batch jobs over the landing table: the layers, checks and quick looks.

Each job takes a session and a tables folder (``<folder>/<name>.parquet``)
and returns a lazy DataFrame, so callers can show, count or write it and
Catalyst plans the whole chain from the Parquet scan up.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import minute_of
from tidemark.operators import browse, evolution, metrics, quality
from tidemark.operators.dedup import tied_versions as tied_versions_of
from tidemark.operators.dedup import silver_ids, to_silver, version_struct
from tidemark.operators.normalize import to_bronze
from tidemark.plans.incremental import restated_minutes as restated_after_cutoff
from tidemark.session import use_utc, work_dir
from tidemark.sources.tables import read_raw


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return to_bronze(read_raw(spark, tables_dir))


def bronze_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows normalized: code casing, empty ids to NULL, landing types."""
    return _bronze(spark, tables_dir)


def silver_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every event id over all history."""
    return to_silver(_bronze(spark, tables_dir))


def gold_revenue_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid events and gross revenue per event-time minute."""
    return metrics.revenue_per_minute(silver_events(spark, tables_dir))


def gold_order_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created and cancelled orders per minute and their truncated ratio."""
    return metrics.cancellation_rate(silver_events(spark, tables_dir))


def gold_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, carts, checkouts and payments per minute."""
    return metrics.conversion_funnel(silver_events(spark, tables_dir))


def revenue_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by traffic source, payment method and voucher, with all subtotals."""
    paid = silver_events(spark, tables_dir).where(F.col("event_type") == "order_paid")
    vouchers = evolution.with_payload_text(paid, "voucher_code")
    return metrics.revenue_breakdown(vouchers, ("source", "payment_method", "voucher_code"))


def revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that each revenue minute has had as events arrived."""
    return metrics.revenue_revisions(_bronze(spark, tables_dir))


def latest_revenue_minutes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return metrics.latest_minutes(gold_revenue_per_minute(spark, tables_dir), n)


def latest_cancellation_minutes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return metrics.latest_minutes(gold_order_cancellation_rate(spark, tables_dir), n)


def latest_funnel_minutes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return metrics.latest_minutes(gold_conversion_funnel(spark, tables_dir), n)


def latest_events(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The newest landed raw events."""
    use_utc(spark)
    return browse.latest_events(read_raw(spark, tables_dir), n)


def latest_payloads(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Payloads of the newest landed raw events, byte for byte."""
    use_utc(spark)
    return browse.latest_payloads(read_raw(spark, tables_dir), n)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = _bronze(spark, tables_dir)
    return quality.not_null_failures(bronze, to_silver(bronze))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_keys(silver_events(spark, tables_dir)).select(
        "event_id", F.col("row_count").cast("bigint")
    )


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.offending_values(_bronze(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = _bronze(spark, tables_dir)
    return quality.quality_report(bronze, to_silver(bronze))


def source_freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Freshness of the landing table at ``as_of`` (default: now, UTC)."""
    use_utc(spark)
    as_of_col = None if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    return quality.source_freshness(read_raw(spark, tables_dir), as_of_col)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.high_water_mark(_bronze(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return quality.duplicate_ids(read_raw(spark, tables_dir))


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct ids per layer.

    Raw is read once: rows are summed up by id, which also finds the version that
    silver keeps, then by that version's minute, and then in total.
    """
    use_utc(spark)
    bronze = to_bronze(read_raw(spark, tables_dir))
    valid = F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
    ids = bronze.groupBy("event_id").agg(F.count(F.lit(1)).alias("rows"), F.max(F.when(valid, version_struct())).alias("kept"))
    minutes = ids.groupBy(minute_of("kept.event_time").alias("minute")).agg(
        F.sum("rows").alias("rows"),
        F.count("event_id").alias("ids"),
        F.count("kept").alias("silver"),
        F.count_if(F.col("kept.event_type") == "order_paid").alias("paid"),
        F.count_if(F.col("kept.event_type").isin("order_created", "order_cancelled")).alias("orders"),
    )
    total = minutes.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("ids"), F.lit(0)).alias("ids"),
        F.coalesce(F.sum("silver"), F.lit(0)).alias("silver"),
        *[F.count_if(F.col(name) > 0).alias(f"{name}_minutes") for name in ("paid", "orders", "silver")],
    )
    counts = {
        "raw": ("rows", "ids"),
        "bronze": ("rows", "ids"),
        "silver": ("silver", "silver"),
        "gold_revenue_per_minute": ("paid_minutes", None),
        "gold_order_cancellation_rate": ("orders_minutes", None),
        "gold_conversion_funnel": ("silver_minutes", None),
    }
    lines = [
        F.struct(
            F.lit(layer).alias("layer"),
            F.col(rows).cast("bigint").alias("row_count"),
            (F.col(distinct) if distinct else F.lit(None)).cast("bigint").alias("distinct_event_ids"),
        )
        for layer, (rows, distinct) in counts.items()
    ]
    return total.select(F.inline(F.array(*lines)))


def approx_distinct_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    return quality.approx_layer_ids("raw", raw).unionByName(
        quality.approx_layer_ids("silver", silver_ids(to_bronze(raw)))
    )


def tied_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tied_versions_of(_bronze(spark, tables_dir))


def evolved_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return evolution.evolved_fields(read_raw(spark, tables_dir))


def evolved_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return evolution.payload_key_inventory(read_raw(spark, tables_dir))


def restated_minutes(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Revenue minutes changed by the rows landed at or after ``cutoff``
    (default 2026-05-04 12:00:00)."""
    use_utc(spark)
    return restated_after_cutoff(read_raw(spark, tables_dir), cutoff or datetime(2026, 5, 4, 12, 0, 0))


def ingest_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and early event times per ingest minute."""
    return quality.ingest_lag_summary(_bronze(spark, tables_dir))


def promote_payload_fields(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the raw table with a typed column for every payload field that has none;
    returns these fields with their types and how they are filled.

    The widened table goes to ``target`` and the returned report to ``<target>_fields``,
    by default in a fresh folder.
    """
    target = target or f"{work_dir(spark, 'promoted')}/raw_events"
    exact = spark.newSession()  # a field may differ from a column only in case
    exact.conf.set("spark.sql.caseSensitive", "true")
    use_utc(exact)
    raw = read_raw(exact, tables_dir)
    types = {row["field"]: row["column_type"] for row in evolution.new_field_types(raw).orderBy("field").collect()}
    evolution.widened(raw, types).write.parquet(target)
    evolution.filled_fields(exact.read.parquet(target), types).write.parquet(f"{target}_fields")
    return spark.read.parquet(f"{target}_fields")
