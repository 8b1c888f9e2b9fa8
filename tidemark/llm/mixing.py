"""Mixing documents of several sources to target weights.

Every document has a point, a hash of its key. A source whose target is 1.7 times
its size takes all of its documents once, and those below a threshold on the
points once more. The threshold comes from a histogram: sizes are summed by source
and bucket of the points, the bucket in which the sum passes the target is found,
and only that bucket is divided again. No document is ever sorted, and a document
is in the mix or not by its own point alone, so a smaller target takes a subset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
POINT_BITS = 60
BUCKET_BITS = 10
#: Sources whose thresholds are sent to every task, at most.
BROADCAST_SOURCES = 100_000


def n_words(text: str) -> Column:
    """Runs of characters other than the space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add each source's target to a table of source and source_size.

    Sources in code-point order, null last, have the weights in turn. Together
    the targets equal the sum of all sizes. None is above ``max_repeats`` times
    its source's size: with sources ordered by how soon they reach that limit,
    the first one that stays below it fixes the words for each unit of weight.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = max_repeats * F.col("source_size")
    weighed = sizes.withColumn("weight", weight).withColumn("reach", limit / F.col("weight"))
    ahead = Window.orderBy("reach", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(ahead), F.lit(0))
    unit = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0)))
    units = weighed.withColumn("unit", unit)
    unit = F.min_by(F.when(F.col("unit") <= F.col("reach"), F.col("unit")), F.when(F.col("unit") <= F.col("reach"), F.col("reach")))
    return units.withColumn("unit", unit.over(everything)).select(
        "source", "source_size", F.least(limit.cast("double"), F.col("unit") * F.col("weight")).alias("target")
    )


def thresholds(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source how often it is taken whole, and the point below which
    its documents are taken once more.

    ``points`` has source, size and point. The boundary bucket is divided until
    it holds one point, which is then taken if that brings the sum nearer to the
    target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    zero = F.lit(0).cast("long")
    start = {"bucket": zero, "below": zero, "mass": zero, "single": F.lit(False)}
    found = targets.withColumn("whole", whole).withColumn("rest", rest).withColumns(start).checkpoint()
    shift = POINT_BITS
    while shift > 0 and not found.where("rest > 0 and not single").isEmpty():
        finer = shift - BUCKET_BITS
        inside = found.select(F.col("source").alias("of"), "bucket", "below", "rest").where("rest > 0")
        here = F.shiftright("point", shift) == F.col("bucket") if shift < POINT_BITS else F.lit(True)
        histogram = (
            points.join(inside, F.col("source").eqNullSafe(F.col("of")) & here)
            .groupBy("of", "below", "rest", F.shiftright("point", finer).alias("bucket"))
            .agg(F.sum("size").alias("mass"), (F.min("point") == F.max("point")).alias("single"))
        )
        upto = F.col("below") + F.sum("mass").over(Window.partitionBy("of").orderBy("bucket"))
        boundary = (
            histogram.withColumn("upto", upto)
            .where("upto >= rest")
            .groupBy("of")
            .agg(F.min_by(F.struct("bucket", (F.col("upto") - F.col("mass")).alias("below"), "mass", "single"), "bucket").alias("at"))
        )
        found = (
            found.drop("bucket", "below", "mass", "single")
            .join(boundary, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "whole", "rest", "at.*")
            .checkpoint()
        )
        shift = finer
    nearer = F.when(F.col("rest") - F.col("below") > F.col("mass") / 2, 1).otherwise(0)
    edge = F.shiftleft(F.col("bucket") + nearer, shift)
    return found.select("source", "source_size", "target", "whole", F.when(F.col("rest") > 0, edge).otherwise(0).alias("edge"))


def mix_sources(
    documents: DataFrame,
    source: str = "source",
    text: str = "text",
    key: tuple[str, ...] = ("doc_id", "text"),
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Adds size (words of the text, null has none), source_size, target (words the
    mix wants from the document's source) and copies (0 to ``max_repeats``). An
    input column with such a name is replaced. Null is a source of its own, the
    last one. Rows with equal keys are taken together. Reruns agree.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.drop("size", "source_size", "target", "copies")
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 64 - POINT_BITS)
    points = documents.select(F.col(source).alias("source"), n_words(text).alias("size"), point.alias("point")).checkpoint()
    sizes = points.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = thresholds(points, source_targets(sizes, weights, max_repeats)).withColumnRenamed("source", "of")
    if limits.count() <= BROADCAST_SOURCES:  # else documents are shuffled by source, which Spark splits where one is large
        limits = F.broadcast(limits)
    copies = (F.col("whole") + (point < F.col("edge")).cast("int")).cast("int")
    return documents.join(limits, F.col(source).eqNullSafe(F.col("of"))).select(
        *documents.columns, n_words(text).alias("size"), "source_size", "target", copies.alias("copies")
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    given = documents.select(F.struct(*documents.columns).alias("document"), "doc_id", "source", "text")
    mixed = mix_sources(given, **options).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def mixed_sizes(documents: DataFrame) -> DataFrame:
    """The mix by document: its size, its source's size and target, and the words taken."""
    mixed = mix_sources(documents.select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
