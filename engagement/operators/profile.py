"""Profiles of interaction data as tables: counts, score range and equal-width histograms
of rows per item, rows per user, scores and mean score per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagement.functions.histogram import equal_width_histogram


def dataset_counts(inter: DataFrame) -> DataFrame:
    return inter.agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
    )


def score_range(inter: DataFrame) -> DataFrame:
    """Lowest and highest non-null score; (1, 1) when there is none."""
    return inter.agg(
        F.coalesce(F.min("score"), F.lit(1.0)).cast("double").alias("lo"),
        F.coalesce(F.max("score"), F.lit(1.0)).cast("double").alias("hi"),
    )


def score_histogram(inter: DataFrame, bins: int = 10) -> DataFrame:
    return equal_width_histogram(inter.select("score"), "score", bins)


def item_count_histogram(inter: DataFrame, bins: int = 10) -> DataFrame:
    per_item = inter.groupBy("item_id").agg(F.count(F.lit(1)).alias("v"))
    return equal_width_histogram(per_item, "v", bins)


def user_count_histogram(inter: DataFrame, bins: int = 10) -> DataFrame:
    per_user = inter.groupBy("user_id").agg(F.count(F.lit(1)).alias("v"))
    return equal_width_histogram(per_user, "v", bins)


def item_mean_score_histogram(inter: DataFrame, bins: int = 10) -> DataFrame:
    per_item = inter.filter(F.col("score").isNotNull()).groupBy("item_id").agg(F.avg("score").alias("v"))
    return equal_width_histogram(per_item, "v", bins)


def profile_interactions(inter: DataFrame, bins: int = 10) -> DataFrame:
    """``metric, bin, lo, hi, n`` for item_count, user_count, score and item_mean_score;
    score metrics only when a non-null score exists, and no rows for empty input (both
    follow from the histograms, which give no rows for no values)."""
    parts = [
        ("item_count", item_count_histogram(inter, bins)),
        ("user_count", user_count_histogram(inter, bins)),
        ("score", score_histogram(inter, bins)),
        ("item_mean_score", item_mean_score_histogram(inter, bins)),
    ]
    out = None
    for name, h in parts:
        h = h.select(F.lit(name).alias("metric"), "bin", "lo", "hi", "n")
        out = h if out is None else out.unionByName(h)
    return out
