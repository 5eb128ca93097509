"""Splitting hot keys away from shuffles.

One member, user or item may hold a large share of all rows (a fleet account, a bot, a
best-seller). A shuffle join on such a key puts all of its rows into one task. The helpers
here find the heavy keys from a partial aggregation, whose result is bounded by
``max_keys`` because each heavy key holds at least ``total / max_keys`` rows, and route
their rows through a broadcast join while the remaining keys shuffle as usual.
"""

from __future__ import annotations

import math
import weakref

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagement.functions.ranking import global_rank

MAX_HEAVY_KEYS = 10_000
MIN_HEAVY_ROWS = 100_000
#: Bins of keys that are counted before the keys themselves.
KEY_BINS = 1 << 16

# Heavy-key lists known to be empty when they were collected; asking Spark again would
# run a job for every routed join.
_KNOWN_EMPTY: weakref.WeakSet = weakref.WeakSet()


def has_no_keys(heavy: DataFrame) -> bool:
    return heavy in _KNOWN_EMPTY or heavy.isEmpty()


def heavy_keys(
    counts: DataFrame,
    keys: list[str],
    n_col: str = "n",
    max_keys: int = MAX_HEAVY_KEYS,
    min_rows: int = MIN_HEAVY_ROWS,
) -> DataFrame:
    """Keys of ``counts`` holding at least ``max(min_rows, total / max_keys)`` rows.

    At most ``max_keys`` keys can pass the threshold, so the list is collected and held as
    a local table: the joins that route by it never recount the rows, know its size, and
    learn whether it is empty without running a job."""
    total, most = counts.agg(F.sum(n_col), F.max(n_col)).first()
    threshold = max(min_rows, math.ceil((total or 0) / max_keys))
    heavy = counts.filter(F.col(n_col) >= threshold).select(*keys)
    # Mostly there are none, and the rows need not be counted again to see that.
    rows = heavy.collect() if (most or 0) >= threshold else []
    table = counts.sparkSession.createDataFrame(rows, heavy.schema)
    if not rows:
        _KNOWN_EMPTY.add(table)
    return table


def find_heavy_keys(rows: DataFrame, key: str, max_keys: int = MAX_HEAVY_KEYS, min_rows: int = MIN_HEAVY_ROWS) -> DataFrame:
    """``heavy_keys`` of one column, without a count for every key.

    Rows are first counted by ``KEY_BINS`` bins of the key's hash, so a task passes on no more than
    one row for each bin. A heavy key makes its bin heavy, and only the keys of such bins are
    counted. ``rows`` is read up to four times."""
    binned = rows.select(key, F.pmod(F.xxhash64(key), F.lit(KEY_BINS)).alias("_bin"))
    full = heavy_keys(binned.groupBy("_bin").agg(F.count(F.lit(1)).alias("n")), ["_bin"], "n", max_keys, min_rows)
    if has_no_keys(full):
        table = rows.sparkSession.createDataFrame([], rows.select(key).schema)
        _KNOWN_EMPTY.add(table)
        return table
    counts = binned.join(F.broadcast(full), "_bin", "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return heavy_keys(counts, [key], "n", max_keys, min_rows)


def split_join(
    big: DataFrame, small: DataFrame, keys: list[str], how: str, heavy: DataFrame
) -> DataFrame:
    """``big.join(small, keys, how)`` with the rows of heavy keys joined by broadcast.

    ``small`` must hold at most one row per key, so its heavy part is no larger than
    ``heavy`` itself. ``how`` is one of inner, left, left_semi, left_anti.
    """
    if has_no_keys(heavy):
        return big.join(small, keys, how)
    hk = F.broadcast(heavy)
    hot_big = big.join(hk, keys, "left_semi")
    cold_big = big.join(hk, keys, "left_anti")
    hot_small = small.join(hk, keys, "left_semi")
    hot = hot_big.join(F.broadcast(hot_small), keys, how)
    cold = cold_big.join(small, keys, how)
    return hot.unionByName(cold)


def join_bounded(
    big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner", max_rows: int = 1_000_000
) -> DataFrame:
    """Broadcast ``small`` only after counting it; beyond ``max_rows`` use a shuffle join."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), keys, how)
    return big.join(small, keys, how)


def rank_within(
    df: DataFrame, keys: list[str], order: list[str], heavy: DataFrame, name: str = "rn", size: str | None = None
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its key group in ``order``, and
    ``size``, if named: the rows of its group.

    Groups of ordinary size use a window. Heavy groups, which a window would put into one
    task each, are ranked by a distributed global rank over ``keys + order`` and shifted by
    the first rank of their group.
    """
    group = Window.partitionBy(*keys)
    sizes = [size] if size else []

    def ranked_in_tasks(rows: DataFrame) -> DataFrame:
        place = (F.row_number().over(group.orderBy(*order)) - 1).cast("long")
        return rows.select("*", place.alias(name), *[F.count(F.lit(1)).over(group).alias(s) for s in sizes])

    if has_no_keys(heavy):
        return ranked_in_tasks(df)
    hk = F.broadcast(heavy.select(*keys))
    cold = ranked_in_tasks(df.join(hk, keys, "left_anti"))
    hot = df.join(hk, keys, "left_semi")
    ranked = global_rank(hot, [*keys, *order], name="_rw_g")
    starts = ranked.groupBy(*keys).agg(F.min("_rw_g").alias("_rw_s"), *[F.count(F.lit(1)).alias(s) for s in sizes])
    # One row per heavy key, so this broadcast is bounded like ``heavy``.
    hot = (
        ranked.join(F.broadcast(starts), keys)
        .withColumn(name, (F.col("_rw_g") - F.col("_rw_s")).cast("long"))
        .drop("_rw_g", "_rw_s")
    )
    return cold.unionByName(hot)
