"""Which metric minutes a batch of newly landed rows changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import metrics
from tidemark.operators.dedup import version_struct
from tidemark.operators.export import ts_literal
from tidemark.operators.normalize import to_bronze


def restated_minutes(raw: DataFrame, cutoff) -> DataFrame:
    """Revenue minutes that landing the rows at or after ``cutoff`` changed.

    One aggregate per id picks both the winner among rows before the cutoff
    and the winner among all rows (the greatest version struct, pre-reduced
    map-side), so the two revenue tables come from one shuffle on id and one
    small shuffle on minute. A minute present on one side only is 'added' or
    'removed'; present on both with other values, 'changed'.
    """
    bronze = to_bronze(raw).where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull())
    version = version_struct()
    before = F.col("ingested_at") < ts_literal(cutoff)
    winners = bronze.groupBy("event_id").agg(
        F.max(F.when(before, version)).alias("b"),
        F.max(version).alias("a"),
    )

    def paid_minutes(side: str) -> DataFrame:
        rows = winners.where(F.col(side).isNotNull() & (F.col(f"{side}.event_type") == "order_paid")).select(f"{side}.*")
        return metrics.revenue_per_minute(rows)

    b = paid_minutes("b").alias("b")
    a = paid_minutes("a").alias("a")
    joined = b.join(a, "metric_minute", "full_outer")
    change = (
        F.when(F.col("b.paid_event_count").isNull(), F.lit("added"))
        .when(F.col("a.paid_event_count").isNull(), F.lit("removed"))
        .when(
            (F.col("b.paid_event_count") != F.col("a.paid_event_count"))
            | (F.col("b.gross_revenue") != F.col("a.gross_revenue")),
            F.lit("changed"),
        )
    )
    return joined.select(
        "metric_minute",
        F.col("b.paid_event_count").alias("before_paid_event_count"),
        F.col("b.gross_revenue").alias("before_gross_revenue"),
        F.col("a.paid_event_count").alias("after_paid_event_count"),
        F.col("a.gross_revenue").alias("after_gross_revenue"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())
