"""Shuffling a corpus into shards in two passes.

The first pass scatters the records by seeded hashes into buckets that fit in
memory; the second brings each bucket's records together, puts them in an order
drawn by a Fisher-Yates shuffle, and writes them. A shard is a run of buckets.

A record's shard depends on its id and the number of shards only: of one hash for
each shard, the highest wins. With one more shard, a record therefore stays where
it is or moves to the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import checkpoint_root

SHARDS = 16
#: Bytes of text in a bucket, on average.
BUCKET_BYTES = 16_000_000
#: Copies of a record that one row stands for while they are dealt out.
COPIES = 1000


def shard_of(key: str, shards: int) -> Column:
    """The shard, from 0, whose hash with the key is the highest."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(F.xxhash64(key, i).alias("draw"), i.alias("shard")))
    return F.array_max(draws)["shard"]


def text_bytes(text: str) -> Column:
    """Bytes of the text in UTF-8 (null has none) and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def into_buckets(records: DataFrame, shards: int, buckets: int, key: str, text: str, seed: int, bucket_bytes: int) -> DataFrame:
    """Each row as record, with its shard and its bucket in it.

    Rows with equal key and text share a bucket unless they would outgrow it. Then
    equal rows are counted and numbered, and the number helps to choose the bucket.
    Equal rows can stand for each other, so a repeated run deals them out alike.
    """
    bucket = lambda *of: F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(buckets)).cast("int").alias("bucket")
    same = F.xxhash64(key, text).alias("same")
    placed = records.select(F.struct(*records.columns).alias("record"), shard_of(key, shards).alias("shard"), bucket(key, text), same)
    if buckets > 1:
        sizes = records.select(same, text_bytes(text).alias("size")).groupBy("same").agg(F.sum("size").alias("size"))
        large = sizes.where(F.col("size") > bucket_bytes).select("same").checkpoint()
        if not large.isEmpty():
            counted = placed.join(F.broadcast(large), "same", "left_semi").groupBy("record", "shard", "same").agg(F.count("*").alias("n"))
            parts = counted.withColumn("part", F.explode(F.expr(f"sequence(0, (n - 1) div {COPIES})"))).repartition("same", "part")
            copies = parts.withColumn("copy", F.explode(F.expr(f"sequence(part * {COPIES}, least(n, (part + 1) * {COPIES}) - 1)")))
            placed = placed.join(F.broadcast(large), "same", "left_anti").select("record", "shard", "bucket")
            return placed.union(copies.select("record", "shard", bucket("same", "copy")))
    return placed.select("record", "shard", "bucket")


def shuffle_into_shards(
    records: DataFrame,
    shards: int = SHARDS,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Give each record a shard and a place in it.

    Adds shard and slot, which counts from 0 without gaps in each shard; input
    columns of that name are replaced. The rows come sorted by both within their
    partition, ready to be written. Records with a null key share a shard.
    """
    checkpoint_root(records.sparkSession)
    records = records.drop("shard", "slot")
    total = records.agg(F.sum(text_bytes(text))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    placed = into_buckets(records, shards, buckets, key, text, seed, bucket_bytes)

    counts = placed.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))

    # Sorted records in sorted buckets: the draws of a repeated task are the same.
    gathered = (
        placed.repartition(shards * buckets, "shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.sort_array(F.collect_list("record")).alias("records"))
        .sortWithinPartitions("shard", "bucket")
        .select("shard", "bucket", F.shuffle("records", seed).alias("records"))
    )
    return (
        gathered.join(offsets, ["shard", "bucket"])
        .select("shard", "offset", F.posexplode("records").alias("place", "record"))
        .select("record.*", "shard", (F.col("offset") + F.col("place")).alias("slot"))
    )


def write_shards(records: DataFrame, path: str, **options) -> None:
    """Shuffle the records and write them to ``path``, one folder for each shard."""
    shuffle_into_shards(records, **options).write.partitionBy("shard").parquet(path)


def shard_listing(documents: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write the documents as shards to ``path`` and list what was written there:
    size and checksum of each text, its shard and slot, and the shard it would
    have if there were one more."""
    documents = documents.select("doc_id", "text")
    write_shards(documents, path, shards=shards)
    # Without documents there is no file to read the columns from.
    written = T.StructType([*documents.schema, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return documents.sparkSession.read.schema(written).parquet(path).select(
        "doc_id",
        text_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int"),
        "slot",
        shard_of("doc_id", shards + 1).alias("grown_shard"),
    )
