"""Dealing rows out to shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from vigil.sources.tables import read_table

SHARDS = 8
# Ranges of the key hash within a shard. Slots are numbered range by range, so no task
# sorts a whole shard. The counts that join the ranges up have SHARDS x RANGES rows at most.
RANGES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of a key, from 0 to ``shards`` - 1, by jump consistent hashing.

    The key's pseudo-random sequence says at which shard counts it moves. With one more
    shard, a key either stays or moves to the new shard. Each step jumps to the next count
    at which the key moves, so ``shards`` steps are always enough, and later ones do nothing.
    """
    def step(state: Column, i: Column) -> Column:
        # uniform in (0, 1], from 53 bits of the key's i-th hash
        chance = (F.shiftrightunsigned(F.xxhash64(key, i), 11) + F.lit(1)) / F.lit(float(2 ** 53))
        jump = F.floor((state["next"] + F.lit(1)) / chance)
        going = state["next"] < F.lit(shards)
        return F.struct(F.when(going, state["next"]).otherwise(state["shard"]).alias("shard"),
                        F.when(going, jump).otherwise(state["next"]).alias("next"))

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda s: s["shard"]).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS, ranges: int = RANGES) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to rows.

    ``shard`` depends on the key and the shard count alone; rows with equal keys share a
    shard, and null keys count as one key. ``grown_shard`` is the shard if there were one
    more. ``slot`` numbers the rows of a shard from 0 without gaps, in the order of the
    key's hash. Columns of the input with these names are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    mixed = F.xxhash64(F.lit("slot"), F.col(f"`{key}`"))
    dealt = rows.select(*[F.col(f"`{c}`") for c in kept], jump_shard(F.col(f"`{key}`"), shards).alias("shard"),
                        jump_shard(F.col(f"`{key}`"), shards + 1).alias("grown_shard"),
                        F.pmod(mixed, F.lit(ranges)).cast("int").alias("_range"), mixed.alias("_order"))
    counts = dealt.groupBy("shard", "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_range").orderBy("_order", F.col(f"`{key}`"))
    numbered = dealt.withColumn("_place", F.row_number().over(within) - F.lit(1))
    return (numbered.join(F.broadcast(starts), ["shard", "_range"])
            .select(*[F.col(f"`{c}`") for c in kept], "shard",
                    (F.col("_start") + F.col("_place")).cast("bigint").alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size in bytes and a checksum."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return assign_shards(documents, "doc_id")
