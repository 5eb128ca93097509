"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but never more than a number of epochs
of itself; what a capped source cannot take is shared by the others in proportion to their
weights, until no target is above its cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagement.llm.native_text import word_count
from engagement.llm.positions import running_total


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` (double) to one row per source with ``source_size`` and ``weight``.

    The targets are min(cap, level * weight) at the one level at which they add up to
    ``share`` times all sizes. Sorting the sources by cap over weight gives that level in one
    pass: sources before it are capped, the others are not; a cap too many would only lower it. The window holds one row per
    source. Sources of weight 0 or size 0 get 0; with no room left, all end at their caps.
    """
    cap, weight = F.col("source_size") * float(max_epochs), F.coalesce(F.col("weight"), F.lit(0)).cast("double")
    ratio = F.when(weight > 0, cap / weight).otherwise(F.lit(float("inf")))
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy("_ratio", "_cap", "_weight").rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        sources.select("*", cap.alias("_cap"), weight.alias("_weight"), ratio.alias("_ratio"))
        .withColumn("_budget", F.sum("source_size").over(everything) * float(share))
        .withColumn("_capped", F.coalesce(F.sum(F.when(F.col("_weight") > 0, F.col("_cap"))).over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.when(F.col("_open") > 0, (F.col("_budget") - F.col("_capped")) / F.col("_open")))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything))
    )
    target = F.least(F.col("_cap"), F.coalesce(F.col("_level"), F.lit(float("inf"))) * F.col("_weight"))
    return filled.withColumn("target", F.when(F.col("_weight") > 0, target).otherwise(F.lit(0.0))).drop(
        "_cap", "_weight", "_ratio", "_budget", "_capped", "_open", "_level"
    )


def mix_sources(docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``docs`` (``doc_id, text_key, source, size``)
    with ``source_size, target, repeats``.

    ``weights`` has one row per source (``source, weight``); null is a source like any other.
    Every document is taken for each whole epoch of its source's target. The fraction that is
    left is drawn in a seeded order that depends on the documents alone: documents join until
    their sizes reach it, so a source ends within half a document of its target.
    """
    sizes = docs.groupBy(F.col("source").alias("_source")).agg(F.sum("size").alias("source_size"))
    sources = water_fill(
        sizes.join(weights, sizes["_source"].eqNullSafe(weights["source"])).drop("source"), share, max_epochs
    )
    ordered = running_total(
        docs.select("doc_id", "text_key", "source", "size"),
        "source",
        F.col("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text_key"),
        "_before",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rest = F.col("target") - F.floor("_rate") * F.col("source_size")
    extra = F.col("_before") + F.col("size") / 2 < rest
    return (
        ordered.join(sources, ordered["source"].eqNullSafe(sources["_source"]))
        .withColumn("_rate", rate)
        .withColumn("repeats", F.floor("_rate").cast("long") + extra.cast("long"))
        .drop("_source", "_before", "_rate", "weight")
    )


def cyclic_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """One row per source with a weight from ``cycle``, dealt by code point, null last."""
    place: Column = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select("source").distinct().select("source", F.get(listed, place % len(cycle)).alias("weight"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """The columns that mixing needs: ids, a hash of the text, source and number of words."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source", word_count(F.col("text")).alias("size"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from every document, at most two epochs of
    a source. Null and blank texts have size 0 and give nothing."""
    docs = sized_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    mixed = mix_sources(docs, cyclic_weights(docs, [3, 1, 2]), share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))
