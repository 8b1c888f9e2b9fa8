"""Quick looks at the newest rows of a table.

Each is a top-k: Spark keeps the best ``n`` rows per partition and merges
them, so nothing is sorted in full. The order is made total with trailing
tie-breakers so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(table: DataFrame, columns: list[str], n: int) -> DataFrame:
    """The ``n`` rows with the greatest ``ingested_at``, newest first."""
    order = [F.col("ingested_at").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in columns if c != "ingested_at"
    ]
    return table.select(*columns).orderBy(*order).limit(n)


def latest_events(raw: DataFrame, n: int = 10) -> DataFrame:
    return latest_rows(raw, ["event_id", "event_type", "ingested_at"], n)


def latest_payloads(raw: DataFrame, n: int = 3) -> DataFrame:
    return latest_rows(raw, ["event_id", "ingested_at", "raw_payload"], n)
