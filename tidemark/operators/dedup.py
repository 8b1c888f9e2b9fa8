"""Silver: keep the latest version of each event id.

A reused id is a wholly new event, so the version kept may have another type
or minute than earlier ones. The order that picks it is: latest
``ingested_at``, then latest ``event_time``, then the greatest ``raw_payload``
in code-point order, then the greatest remaining columns in column order,
NULLs losing every comparison. The order is total over distinct rows, so the
result does not depend on input order and exact copies collapse to one row.

The plan is ``row_number() = 1`` over a window partitioned by id. Spark turns
that into a per-partition group limit on both sides of the one shuffle, so a
heavily reused id is cut to one row per map task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import RAW_COLUMNS

RANK_COLUMN = "_version_rank"


def version_order(columns=RAW_COLUMNS, key: str = "event_id") -> list[Column]:
    """Winner-first order of the versions of one id."""
    lead = ["ingested_at", "event_time", "raw_payload"]
    rest = [c for c in columns if c not in lead and c != key]
    return [F.col(c).desc_nulls_last() for c in lead + rest]


def version_struct(columns=RAW_COLUMNS, key: str = "event_id") -> Column:
    """The row as a struct whose ordering is :func:`version_order`: the
    greatest struct is the winning version (struct comparison puts NULL
    fields lowest, so NULLs lose, as in the window order)."""
    lead = ["ingested_at", "event_time", "raw_payload"]
    rest = [c for c in columns if c not in lead and c != key]
    return F.struct(*[F.col(c) for c in lead + rest])


def latest_per_key(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep the winning row of each key under :func:`version_order`."""
    window = Window.partitionBy(key).orderBy(*version_order(df.columns, key))
    return (
        df.withColumn(RANK_COLUMN, F.row_number().over(window))
        .where(F.col(RANK_COLUMN) == 1)
        .drop(RANK_COLUMN)
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Drop rows without an id or event time, then keep the latest version."""
    valid = bronze.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull())
    return latest_per_key(valid).select(*RAW_COLUMNS)


def silver_ids(bronze: DataFrame) -> DataFrame:
    """The event ids that silver holds, each once, without ranking versions."""
    return bronze.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull()).select("event_id").distinct()


def tied_versions(bronze: DataFrame) -> DataFrame:
    """Ids whose winner is decided only by the payload and later tie-breaks.

    For each id, the rows with its greatest ``ingested_at`` and, among those,
    the greatest ``event_time`` are the top rows. An id is listed when its top
    rows are not all identical; ``tied_rows`` counts them (copies included)
    and ``distinct_rows`` the distinct ones.

    Like the winner itself, the top rows are picked on both sides of the one
    shuffle, so only rows that tie in their map task move.
    """
    valid = bronze.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull())
    newest = Window.partitionBy("event_id").orderBy(F.col("ingested_at").desc_nulls_last(), F.col("event_time").desc_nulls_last())
    top = valid.withColumn(RANK_COLUMN, F.rank().over(newest)).where(F.col(RANK_COLUMN) == 1)
    per_id = top.groupBy("event_id", "ingested_at", "event_time").agg(
        F.count(F.lit(1)).alias("tied_rows"),
        F.count_distinct(version_struct()).alias("distinct_rows"),
    )
    return per_id.where(F.col("distinct_rows") > 1)
