"""Equal-width histograms as tables ``(bin, lo, hi, n)``.

Bins run from the minimum to the maximum value; bin ``i`` holds values in ``[lo, hi)``
and the last bin is closed. All-equal values give one bin with ``lo = hi``; no values give
no rows. Only one-row statistics are broadcast; the counting is a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(values: DataFrame, col: str, bins: int = 10) -> DataFrame:
    spark = values.sparkSession
    x = F.col(col).cast("double")
    v = values.select(x.alias("_x")).filter(F.col("_x").isNotNull())
    stats = v.agg(
        F.min("_x").alias("_mn"), F.max("_x").alias("_mx"), F.count(F.lit(1)).alias("_cnt")
    ).filter(F.col("_cnt") > 0)
    nb = F.when(F.col("_mx") > F.col("_mn"), F.lit(bins)).otherwise(F.lit(1))
    width = (F.col("_mx") - F.col("_mn")) / F.lit(float(bins))

    def lo(i):
        return F.col("_mn") + i * width

    def hi(i):
        return F.when(i >= nb - 1, F.col("_mx")).otherwise(F.col("_mn") + (i + 1) * width)

    edges = (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .crossJoin(F.broadcast(stats))
        .filter(F.col("bin") < nb)
        .select("bin", lo(F.col("bin")).alias("lo"), hi(F.col("bin")).alias("hi"))
    )
    raw = F.when(
        F.col("_mx") > F.col("_mn"),
        F.least(F.floor((F.col("_x") - F.col("_mn")) / width), F.lit(bins - 1)),
    ).otherwise(F.lit(0))
    b0 = F.col("_b0")
    adjusted = (
        F.when(F.col("_x") < lo(b0), b0 - 1)
        .when((b0 < nb - 1) & (F.col("_x") >= hi(b0)), b0 + 1)
        .otherwise(b0)
    )
    counts = (
        v.crossJoin(F.broadcast(stats))
        .withColumn("_b0", raw.cast("int"))
        .withColumn("bin", adjusted.cast("int"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        edges.join(counts, "bin", "left")
        .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )
