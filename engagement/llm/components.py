"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagement.functions.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (``a, b``): the least node it is linked to,
    directly or not.

    Each round points every node's larger neighbours, then its smaller ones, at the least node
    around it, until all point at their root. Least nodes are found by grouping, which combines
    before the shuffle, so a node with very many links is no hot key. Rounds are written to the
    shared checkpoint folder.
    """
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    ).distinct()
    edges = cut_lineage(edges)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy(F.col("node").alias("_node")).agg(F.min("root").alias("_least"))
        # Larger neighbours of a node learn the least one around it.
        outward = edges.join(least, F.col("root") == F.col("_node")).select("node", F.least("_least", "root").alias("root"))
        least = outward.groupBy(F.col("node").alias("_node")).agg(F.min("root").alias("_least"))
        # So do the smaller ones.
        inward = outward.join(least, F.col("node") == F.col("_node"))
        edges = inward.select(F.explode(F.array(F.struct("node", F.col("_least").alias("root")), F.struct(F.col("root").alias("node"), F.col("_least").alias("root")))).alias("e"))
        edges = cut_lineage(edges.select("e.*").where("node != root").distinct())
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == state:
            return edges
        state = found
