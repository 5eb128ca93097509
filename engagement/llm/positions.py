"""Running totals inside groups of any size, without one task per group.

Rows are placed in a seeded hash order. The top bits of the hash cut every group into
buckets, totals of whole buckets give each bucket its offset, and a window sums inside the
bucket only. Identical rows are counted before they are ordered, so a row that repeats a
billion times is one row of the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 11


def running_total(df: DataFrame, group: str, value: Column, order: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``group`` before this one.

    ``df`` holds only the columns that the caller needs (all are grouped on); ``order`` is a
    64-bit hash of them. Equal rows take successive places. Nulls form a group of their own.
    """
    columns = df.columns
    rows = (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_value", value)
        .withColumn("_order", order)
        .withColumn("_bucket", F.shiftright("_order", 64 - _BUCKET_BITS))
    )
    sums = rows.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_of")).agg(
        F.sum(F.col("_value") * F.col("_copies")).alias("_sum")
    )
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_group", "_of", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = (
        Window.partitionBy(group, "_bucket")
        .orderBy("_order", *columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.withColumn("_before", F.coalesce(F.sum(F.col("_value") * F.col("_copies")).over(inside), F.lit(0)))
    joined = placed.join(
        offsets, placed[group].eqNullSafe(offsets["_group"]) & (placed["_bucket"] == offsets["_of"])
    )
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)).alias("_copy")
    return joined.select("*", copy).select(
        *columns,
        (F.col("_offset") + F.col("_before") + F.col("_copy") * F.col("_value")).cast("long").alias(name),
    )
