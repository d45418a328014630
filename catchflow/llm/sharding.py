"""Stable assignment of documents to shards by jump consistent hashing.

A key's candidate shards form a growing sequence of pseudo-random jumps that
depends on the key alone; its shard is the last candidate below the number of
shards.  One more shard therefore takes over only the keys whose next jump
lands on it, and no table of the ring is kept.  Everything is built-in column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of a shard numbered at the same time; the offsets table has this many rows per shard.
SLICES = 256
# Bytes a document takes in a shard besides its text.
ROW_BYTES = 16


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key; a null key has a shard of its own too."""
    def jump(state: Column, step: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(1 << 53))
        onward = F.struct(state["next"].alias("shard"), F.floor((state["next"] + 1) / uniform).alias("next"))
        return F.when(state["next"] < shards, onward).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # Each jump moves at least one shard on, so there are never more jumps than shards.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"].cast("int"))


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Shard and place within it for every document.

    Returns ``doc_id``, ``size`` (bytes of the text plus 16), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2 ... without gaps in each shard) and
    ``grown_shard``, where the document goes with one shard more.  Null texts
    count as empty.  Rows with the same id share a shard and have slots of
    their own; a null id is a key like any other.

    Slots are numbered in 256 slices of each shard at a time: the slices'
    counts, a table of fixed size, say where each one starts.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.col("doc_id")
    placed = documents.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("slice"), key), F.lit(SLICES)).cast("int").alias("slice"))
    counts = placed.groupBy("shard", "slice").count()
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(starts), ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"), "grown_shard")


def write_shards(documents: DataFrame, shards: int, folder: str) -> None:
    """Write ``documents`` to ``folder`` with a folder ``shard=N`` for each shard, in files of Spark's advised size."""
    (documents.withColumn("shard", jump_shard(documents["doc_id"], shards)).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(folder))
