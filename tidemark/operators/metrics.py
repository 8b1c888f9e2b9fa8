"""Gold: per-minute metrics over silver.

``metric_minute`` is ``event_time`` cut to the minute. Each table is a single
hash aggregate on the minute, which Spark splits into a partial aggregate
before the shuffle and a final one after it, so only one row per minute and
map task crosses the network however skewed the minutes are. None of the
tables fills gaps, and each has its own row set:

* revenue: minutes with at least one ``order_paid`` row;
* cancellation rate: minutes with an ``order_created`` or ``order_cancelled``
  row;
* funnel: minutes with any row at all, unknown types included.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import minute_of
from tidemark.operators.dedup import version_order

FUNNEL_COLUMNS = [
    "metric_minute",
    "page_view_count",
    "add_to_cart_count",
    "checkout_started_count",
    "order_paid_count",
]

# Scale of the cancellation rate: it is truncated, not rounded, to 8 decimals.
RATE_SCALE = 100000000


def line_revenue() -> Column:
    """price x quantity with a missing price counting as 0 and a missing
    quantity as 1, kept in exact decimal."""
    return F.coalesce(F.col("price"), F.lit(0)) * F.coalesce(F.col("quantity"), F.lit(1))


def truncated_rate(cancelled: str, created: str) -> Column:
    """cancelled / created truncated to 8 decimals; 0 when nothing was created.

    The quotient is taken in integers (``div``), then scaled back by an exact
    decimal factor, so no rounding happens anywhere.
    """
    # A bigint quotient fits decimal(19,0); times decimal(8,8) that is an exact
    # decimal(28,8), below Spark's 38-digit limit, so no digit is dropped.
    scaled = F.expr(f"({cancelled} * {RATE_SCALE}) div {created}").cast("decimal(19,0)")
    rate = scaled * F.lit(Decimal("0.00000001")).cast("decimal(8,8)")
    return (
        F.when(F.col(created) == 0, F.lit(0).cast("decimal(27,8)"))
        .otherwise(rate.cast("decimal(27,8)"))
    )


def revenue_per_minute(silver: DataFrame) -> DataFrame:
    paid = silver.where(F.col("event_type") == "order_paid")
    return paid.groupBy(minute_of("event_time").alias("metric_minute")).agg(
        F.count(F.lit(1)).alias("paid_event_count"),
        F.sum(line_revenue()).cast("decimal(38,2)").alias("gross_revenue"),
    )


def revenue_breakdown(silver: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Paid events and revenue for every subset of ``columns`` and combination of
    their values.

    ``grouped_by`` names the subset ('total' for the empty one), since NULL in a column
    can also be one of its values. The full combinations are summed first, and only
    these sums are repeated for the subsets.
    """
    paid = silver.where(F.col("event_type") == "order_paid")
    finest = paid.groupBy(*columns).agg(F.count(F.lit(1)).alias("events"), F.sum(line_revenue()).alias("revenue"))
    subset = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in columns])
    sums = finest.cube(*columns).agg(
        subset.alias("subset"),
        F.sum("events").alias("paid_event_count"),
        F.sum("revenue").cast("decimal(38,2)").alias("gross_revenue"),
    )
    named = F.when(F.col("subset") == "", "total").otherwise(F.col("subset")).alias("grouped_by")
    return sums.where(F.col("paid_event_count") > 0).select(named, *columns, "paid_event_count", "gross_revenue")


def revenue_revisions(bronze: DataFrame) -> DataFrame:
    """Every value that each revenue minute has had, by the minute ``as_of`` which it had
    changed; NULL once its last paid event is gone.

    A version that arrives in a later minute always replaces earlier ones of its event.
    So the best version of each event and minute of arrival is found first, and each adds
    its revenue and takes back that of the one before it. Rows without a time of arrival
    never count. What is kept in order is at most a row for each minute of arrival, for
    an event as for a metric minute.
    """
    known = bronze.dropna(subset=["event_id", "event_time", "ingested_at"]).withColumn("arrived", minute_of("ingested_at"))
    best = Window.partitionBy("event_id", "arrived").orderBy(*version_order())
    paid = F.col("event_type") == "order_paid"
    versions = known.withColumn("place", F.row_number().over(best)).where("place = 1").select(
        "event_id",
        (F.col("arrived") + F.expr("INTERVAL 1 MINUTE")).alias("as_of"),
        F.when(paid, minute_of("event_time")).alias("metric_minute"),
        F.when(paid, line_revenue()).alias("revenue"),
    )
    before = F.lag(F.struct("metric_minute", "revenue")).over(Window.partitionBy("event_id").orderBy("as_of"))
    replaced = versions.withColumn("before", before)
    change = F.array(
        F.struct("metric_minute", F.lit(1).alias("events"), "revenue"),
        F.struct(F.col("before.metric_minute"), F.lit(-1).alias("events"), (-F.col("before.revenue")).alias("revenue")),
    )
    changes = replaced.select("as_of", F.inline(change)).where(F.col("metric_minute").isNotNull())
    sums = changes.groupBy("metric_minute", "as_of").agg(F.sum("events").alias("events"), F.sum("revenue").alias("revenue"))
    in_order = Window.partitionBy("metric_minute").orderBy("as_of")
    figures = sums.where("events <> 0 or revenue <> 0").select(
        "metric_minute",
        "as_of",
        F.row_number().over(in_order).cast("bigint").alias("revision"),
        F.sum("events").over(in_order).alias("paid_event_count"),
        F.sum("revenue").over(in_order).cast("decimal(38,2)").alias("gross_revenue"),
    )
    present = F.col("paid_event_count") > 0
    return figures.withColumns({name: F.when(present, F.col(name)) for name in ("gross_revenue", "paid_event_count")})


def cancellation_rate(silver: DataFrame) -> DataFrame:
    orders = silver.where(F.col("event_type").isin("order_created", "order_cancelled"))
    counts = orders.groupBy(minute_of("event_time").alias("metric_minute")).agg(
        F.count_if(F.col("event_type") == "order_created").alias("created_order_count"),
        F.count_if(F.col("event_type") == "order_cancelled").alias("cancelled_order_count"),
    )
    return counts.withColumn(
        "cancellation_rate", truncated_rate("cancelled_order_count", "created_order_count")
    )


def conversion_funnel(silver: DataFrame) -> DataFrame:
    return silver.groupBy(minute_of("event_time").alias("metric_minute")).agg(
        F.count_if(F.col("event_type") == "page_view").alias("page_view_count"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("add_to_cart_count"),
        F.count_if(F.col("event_type") == "checkout_started").alias("checkout_started_count"),
        F.count_if(F.col("event_type") == "order_paid").alias("order_paid_count"),
    )


def minute_metrics(silver: DataFrame) -> DataFrame:
    """Every per-minute counter of the three tables in one aggregate.

    Used when all three tables are rebuilt together: silver is scanned once
    (four columns) and shuffled once, and the three tables are projections of
    this small result.
    """
    kind = F.col("event_type")
    return silver.groupBy(minute_of("event_time").alias("metric_minute")).agg(
        F.count_if(kind == "order_paid").alias("order_paid_count"),
        F.sum(F.when(kind == "order_paid", line_revenue())).cast("decimal(38,2)").alias("gross_revenue"),
        F.count_if(kind == "order_created").alias("created_order_count"),
        F.count_if(kind == "order_cancelled").alias("cancelled_order_count"),
        F.count_if(kind == "page_view").alias("page_view_count"),
        F.count_if(kind == "add_to_cart").alias("add_to_cart_count"),
        F.count_if(kind == "checkout_started").alias("checkout_started_count"),
    )


def split_minute_metrics(metrics: DataFrame) -> dict[str, DataFrame]:
    """The three gold tables from :func:`minute_metrics`."""
    revenue = metrics.where(F.col("order_paid_count") > 0).select(
        "metric_minute",
        F.col("order_paid_count").alias("paid_event_count"),
        "gross_revenue",
    )
    cancellation = metrics.where(
        (F.col("created_order_count") + F.col("cancelled_order_count")) > 0
    ).select(
        "metric_minute",
        "created_order_count",
        "cancelled_order_count",
        truncated_rate("cancelled_order_count", "created_order_count").alias("cancellation_rate"),
    )
    funnel = metrics.select(*FUNNEL_COLUMNS)
    return {
        "gold_revenue_per_minute": revenue,
        "gold_order_cancellation_rate": cancellation,
        "gold_conversion_funnel": funnel,
    }


def dashboard(tables: dict[str, DataFrame]) -> DataFrame:
    """The three metric tables side by side, one row per minute found in any."""
    revenue, cancellation, funnel = (
        tables[name] for name in ("gold_revenue_per_minute", "gold_order_cancellation_rate", "gold_conversion_funnel")
    )
    return funnel.join(revenue, "metric_minute", "full").join(cancellation, "metric_minute", "full")


def latest_minutes(metric_table: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest minutes of a metric table, newest first (top-k)."""
    return metric_table.orderBy(F.col("metric_minute").desc()).limit(n)
