"""Passing whole texts through Python tasks in Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from engagement.functions.shipping import ship_package


#: Limits of one Arrow batch of texts, for sessions that set none. Spark's own would let a task
#: hold ten thousand texts several times over.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000", "spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def limit_batches(spark: SparkSession) -> None:
    """Set ``BATCH_LIMITS`` in the session, unless its user has."""
    for name, limit in BATCH_LIMITS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, limit)


def text_pass(docs: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str | StructType) -> DataFrame:
    """``mapInPandas`` with this package on the executors' import path. Nothing is shuffled,
    each task holds one batch at a time, and a lost task is simply run again. Workers are
    reused, so a task gives its freed memory back at its end."""
    ship_package(docs.sparkSession)
    limit_batches(docs.sparkSession)

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from function(batches)
        release_memory()

    return docs.mapInPandas(task, schema)


def release_memory() -> None:
    """Return freed memory of this process to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def utf8(texts: pd.Series) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t.encode() if isinstance(t, str) else b"" for t in texts]
