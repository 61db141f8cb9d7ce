"""Rendezvous hashing of records over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BUCKETS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard of ``key`` among ``len(weights)`` shards, each drawn in proportion to its weight.

    Every shard gets an exponential waiting time from the hash of key and
    shard number, and the shortest wins. The other shards' times don't change
    when a shard is added, so only the keys that it wins move, all into it.
    Null keys count as one key.
    """
    times = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        times.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("time"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*times))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row in a shard and number each shard's rows without gaps.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes plus 8),
    ``text_crc32``, ``law`` ('key': id and shard count alone decide),
    ``shard``, ``slot`` and ``grown_shard``, the shard once another of
    ``added_weight`` joins. Null texts count as empty. Slots follow a hash of
    the id; equal rows are counted before the shuffle and numbered in a run,
    so repeated rows form no hot group.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    rows = docs.select(key.alias("id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    counted = (rows.groupBy("id", "size", "text_crc32").agg(F.count("*").alias("copies"))
               .withColumn("shard", rendezvous_shard(F.col("id"), weights))
               .withColumn("grown_shard", rendezvous_shard(F.col("id"), [*weights, added_weight]))
               .withColumn("bucket", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOT_BUCKETS)).cast("int")))
    in_bucket = Window.partitionBy("shard", "bucket").orderBy("id", "text_crc32", "size")
    ranked = counted.withColumn("ahead", F.sum("copies").over(in_bucket) - F.col("copies"))
    before = Window.partitionBy("shard").orderBy("bucket")
    starts = (counted.groupBy("shard", "bucket").agg(F.sum("copies").alias("n"))
              .select("shard", "bucket", (F.sum("n").over(before) - F.col("n")).alias("start")))
    first = F.col("start") + F.col("ahead")
    return (ranked.join(starts, ["shard", "bucket"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    F.explode(F.sequence(first, first + F.col("copies") - 1)).alias("slot"), "grown_shard"))
