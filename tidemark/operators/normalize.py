"""Bronze: normalize raw landing rows.

One output row per input row, no filter. The five code columns are
lower-cased and currency upper-cased; an exactly empty ``order_id`` or
``product_id`` becomes NULL (a blank of spaces stays); nothing is trimmed.
Times, quantity and price keep the landing types. The function is a single
projection, so it works the same on a batch and on a streaming DataFrame and
fuses into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import LOWERED_CODES, RAW_COLUMNS


def to_bronze(raw: DataFrame) -> DataFrame:
    rules = {name: F.lower(F.col(name)) for name in LOWERED_CODES}
    rules["currency"] = F.upper(F.col("currency"))
    rules["order_id"] = F.nullif(F.col("order_id"), F.lit(""))
    rules["product_id"] = F.nullif(F.col("product_id"), F.lit(""))
    rules["event_time"] = F.col("event_time").cast("timestamp_ntz")
    rules["ingested_at"] = F.col("ingested_at").cast("timestamp_ntz")
    rules["quantity"] = F.col("quantity").cast("int")
    rules["price"] = F.col("price").cast("decimal(18,2)")
    return raw.select([rules.get(name, F.col(name)).alias(name) for name in RAW_COLUMNS])
