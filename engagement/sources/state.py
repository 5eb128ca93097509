"""Fitted state stored as tables: the gap range used to scale event gaps, and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_gap_range(gap_range: DataFrame, path: str) -> None:
    """Write the one-row ``lo, hi`` table."""
    gap_range.select("lo", "hi").coalesce(1).write.mode("overwrite").parquet(path)


def load_gap_range(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("lo", "hi")
