"""Distributed positions over a total order.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the
rows are range-partitioned by the order, numbered inside each partition, and shifted by
the row counts of the partitions before them; the offsets table has one row per
partition, so broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from engagement.functions.storage import cut_lineage

_LOCAL_BITS = 33


def global_rank(
    df: DataFrame, order: list[str | Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the zero-based position of each row in ``order`` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # The id encodes the partition and the position inside it; it depends on the sampled
    # range bounds, so it is materialised once before it is read twice.
    tagged = cut_lineage(ranged.withColumn("_gr_id", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_gr_part", F.shiftright("_gr_id", _LOCAL_BITS)).withColumn(
        "_gr_local", F.col("_gr_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sizes = tagged.groupBy("_gr_part").agg(F.count(F.lit(1)).alias("_gr_n"))
    before = Window.orderBy("_gr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_gr_part", F.coalesce(F.sum("_gr_n").over(before), F.lit(0)).alias("_gr_off")
    )
    return (
        tagged.join(F.broadcast(offsets), "_gr_part")
        .withColumn(name, F.col("_gr_off") + F.col("_gr_local"))
        .drop("_gr_id", "_gr_part", "_gr_local", "_gr_off")
    )


def running_totals(
    df: DataFrame,
    order: list[Column],
    value_cols: list[str],
    prefix: str = "cum_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<prefix><c>``: the sum of ``c`` over all rows up to and including this one in
    ``order`` (which must be unique). The rows are range-partitioned, summed inside each
    partition by an Arrow-batched scan, and shifted by the totals of earlier partitions."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rt_part", F.spark_partition_id())
    )
    base = tagged.schema
    out_schema = StructType(
        list(base.fields) + [StructField(f"_rt_{c}", base[c].dataType) for c in value_cols]
    )

    def local_sums(batches):
        carry = {c: 0 for c in value_cols}
        for pdf in batches:
            for c in value_cols:
                pdf[f"_rt_{c}"] = pdf[c].cumsum() + carry[c]
                if len(pdf):
                    carry[c] = pdf[f"_rt_{c}"].iloc[-1]
            yield pdf

    local = cut_lineage(tagged.mapInPandas(local_sums, out_schema))
    totals = local.groupBy("_rt_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    before = Window.orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_rt_part",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in value_cols],
    )
    joined = local.join(F.broadcast(offsets), "_rt_part")
    for c in value_cols:
        joined = joined.withColumn(f"{prefix}{c}", F.col(f"_rt_{c}") + F.col(f"_off_{c}")).drop(
            f"_rt_{c}", f"_off_{c}"
        )
    return joined.drop("_rt_part")
