"""Jump consistent hashing: stable keys to shards without a ring table.

A key walks through ever larger shard numbers; its shard is the last stop below the number
of shards. Adding a shard moves only the keys whose next stop it is, and moves them into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.llm.native_text import utf8_crc32
from engagement.llm.positions import running_total

#: Multiplier of the 64-bit linear congruential generator that the published method names.
MULTIPLIER = 2862933555777941757
#: Steps before the rare keys that still walk take the unbounded route. The walk has about
#: ln(shards) stops.
_STEPS = 64
_LOW = 0xFFFFFFFF


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a long key, as an int; a null key counts as 0.

    The generator's state is kept in two 32-bit halves, since SQL arithmetic reports a 64-bit
    overflow instead of wrapping.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.coalesce(key, F.lit(0)).cast("long")
    a0, a1, a_high = MULTIPLIER & 0xFFFF, (MULTIPLIER >> 16) & 0xFFFF, MULTIPLIER >> 32
    low_mask = F.lit(_LOW).cast("long")

    def step(state: Column, _: Column) -> Column:
        high, low, stop = state["high"], state["low"], state["next"]
        upper = low * a1
        sum_low = low * a0 + 1 + F.shiftleft(upper.bitwiseAND(F.lit(0xFFFF)), 16)
        carry = F.shiftright(sum_low, 32) + F.shiftright(upper, 16)
        new_high = (
            carry
            + (low * a_high).bitwiseAND(low_mask)
            + high * a0
            + F.shiftleft((high * a1).bitwiseAND(F.lit(0xFFFF)), 16)
        ).bitwiseAND(low_mask)
        jump = (stop + 1).cast("double") * (F.lit(2147483648.0) / (F.shiftright(new_high, 1) + 1).cast("double"))
        walked = F.struct(
            new_high.alias("high"),
            sum_low.bitwiseAND(low_mask).alias("low"),
            stop.alias("at"),
            F.floor(jump).cast("long").alias("next"),
        )
        return F.when(stop < shards, walked).otherwise(state)

    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"),
        key.bitwiseAND(low_mask).alias("low"),
        F.lit(-1).cast("long").alias("at"),
        F.lit(0).cast("long").alias("next"),
    )

    def walk(steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)

    short = walk(min(shards, _STEPS))
    if shards <= _STEPS:
        return short["at"].cast("int")
    return F.when(short["next"] >= shards, short["at"]).otherwise(walk(shards)["at"]).cast("int")


def assign_shards(docs: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """``docs`` with the shard of every row in ``name`` (an existing column of that name is
    replaced). Keys of any type are hashed first; equal keys share a shard, null keys too."""
    return docs.withColumn(name, jump_shard(F.xxhash64(F.col(key)), shards))


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard, its slot there, and its shard once one more shard is added.

    Only ids, sizes and checksums are shuffled, never texts. Null texts have size 1 and the
    checksum of the empty text; repeated rows take slots of their own.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        utf8_crc32(F.col("text")).alias("text_crc32"),
    )
    placed = running_total(
        assign_shards(docs, "doc_id", shards),
        "shard",
        F.lit(1),
        F.xxhash64("doc_id", "text_crc32", F.lit(1)),
        "slot",
    )
    grown = assign_shards(placed, "doc_id", shards + 1, "grown_shard")
    return grown.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
