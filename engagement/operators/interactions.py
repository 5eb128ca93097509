"""User-item interactions: reading, filtering sparse users and items, dense indexes,
per-user validation split, item priors and known items.

Interactions are ``user_id, item_id, score, ord`` where ``ord`` is a unique sortable column
carrying file order. A bot-like user or a best-selling item can hold a large share of all
rows, so joins against per-key tables go through ``functions.skew.split_join`` with the
heavy keys found once per preparation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagement.functions.ranking import global_rank
from engagement.functions.skew import heavy_keys, join_bounded, rank_within, split_join
from engagement.functions.storage import cut_lineage

#: Pairs of items that one task counts before they are shuffled.
PAIRS_PER_TASK = 3_000_000


def scan_rating_interactions(
    ratings: DataFrame, user: str = "user_id", item: str = "game_id", score: str | None = "rating",
    order: str = "line_no",
) -> DataFrame:
    """``user_id, item_id, score (double, nullable), ord``; duplicates and repeats kept."""
    s = F.col(score).cast("double") if score else F.lit(None).cast("double")
    return ratings.select(
        F.col(user).alias("user_id"), F.col(item).alias("item_id"), s.alias("score"), F.col(order).alias("ord")
    )


def scan_basket_interactions(baskets: DataFrame, user: str = "id", items: str = "fields") -> DataFrame:
    """One unscored interaction per space-separated token; empty tokens keep their position
    but give no row. ``line_no, pos, user_id, item_id, score``."""
    return (
        baskets.select("line_no", F.col(user).alias("user_id"), F.posexplode(F.split(F.col(items), " ")))
        .filter(F.col("col") != "")
        .select(
            "line_no",
            F.col("pos").cast("int").alias("pos"),
            "user_id",
            F.col("col").alias("item_id"),
            F.lit(None).cast("double").alias("score"),
        )
    )


def latest_attributes(attrs: DataFrame, key: str, cols: list[str], order: str = "line_no") -> DataFrame:
    """One row per ``key`` with ``cols`` from its row of greatest ``order`` (nulls kept)."""
    agg = attrs.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_a"))
    return agg.select(key, *[F.col(f"_a.{c}").alias(c) for c in cols])


@dataclass
class KeyStats:
    """Rows per key and the heavy keys among them (bounded, broadcastable)."""

    counts: DataFrame
    heavy: DataFrame


def key_stats(inter: DataFrame, key: str) -> KeyStats:
    counts = inter.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return KeyStats(counts, heavy_keys(counts, [key]))


def filter_sparse(inter: DataFrame, key: str, min_rows: int, stats: KeyStats | None = None) -> DataFrame:
    """Drop rows whose ``key`` has fewer than ``min_rows`` rows (duplicates count)."""
    stats = stats or key_stats(inter, key)
    ok = stats.counts.filter(F.col("n") >= min_rows).select(key)
    return split_join(inter, ok, [key], "left_semi", stats.heavy)


def filter_sparse_users(inter: DataFrame, n: int = 2) -> DataFrame:
    return filter_sparse(inter, "user_id", n)


def filter_sparse_items(inter: DataFrame, n: int = 50) -> DataFrame:
    """Counted once over the given rows; not repeated, so this is not a k-core."""
    return filter_sparse(inter, "item_id", n)


def filter_interactions(inter: DataFrame, min_user_rows: int, min_item_rows: int) -> DataFrame:
    return filter_sparse_items(filter_sparse_users(inter, min_user_rows), min_item_rows)


def index_entities(inter: DataFrame, key: str) -> DataFrame:
    """``id, idx``: dense 0-based indexes in order of first appearance (smallest ``ord``)."""
    first = inter.groupBy(key).agg(F.min("ord").alias("_first"))
    ranked = global_rank(first, ["_first"], name="idx")
    return ranked.select(F.col(key).alias("id"), F.col("idx").cast("int").alias("idx"))


def attach_indexes(
    inter: DataFrame, users: DataFrame, items: DataFrame, heavy_users: DataFrame, heavy_items: DataFrame
) -> DataFrame:
    """Add ``user_idx`` and ``item_idx`` by equi-joins on the index tables."""
    u = users.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    i = items.select(F.col("id").alias("item_id"), F.col("idx").alias("item_idx"))
    with_u = split_join(inter, u, ["user_id"], "inner", heavy_users)
    return split_join(with_u, i, ["item_id"], "inner", heavy_items)


def per_user_split(
    inter: DataFrame, fraction: float = 0.3, heavy_users: DataFrame | None = None, key: str = "user_id"
) -> DataFrame:
    """Add ``split``: each user's (``key``) first ``max(1, round_half_even(fraction * n))`` rows in
    ``ord`` are 'val', the rest 'train'."""
    heavy = heavy_users if heavy_users is not None else key_stats(inter, key).heavy
    with_n = rank_within(inter, [key], ["ord"], heavy, name="_rn", size="_n")
    k = F.greatest(F.lit(1), F.bround(F.col("_n") * F.lit(fraction), 0).cast("long"))
    return with_n.withColumn(
        "split", F.when(F.col("_rn") < k, F.lit("val")).otherwise(F.lit("train"))
    ).drop("_rn", "_n")


def item_priors(inter: DataFrame, key: str = "item_id") -> DataFrame:
    """``item, prior``: the item's score sum over the number of distinct users of all rows.
    Not a mean; it can exceed 1. Unscored rows add nothing."""
    users = inter.agg(F.count_distinct("user_id").alias("_u"))
    sums = inter.groupBy(key).agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("_s"))
    return sums.crossJoin(F.broadcast(users)).select(
        key, (F.col("_s") / F.col("_u")).cast("double").alias("prior")
    )


def item_cooccurrence(inter: DataFrame, block: int = 1000) -> DataFrame:
    """``item_a, item_b, users``: distinct users with both items, ``item_a < item_b``.

    Pairs are counted by the places of their items in the order of ids, which are much smaller
    than ids. A user's items are cut into blocks of ``block``. Where there are more than one, each
    pair of blocks is a row of its own, so a user with very many items is spread over many tasks.
    """
    inter = cut_lineage(inter.select("user_id", "item_id").where("user_id IS NOT NULL AND item_id IS NOT NULL"))
    places = cut_lineage(global_rank(inter.select("item_id").distinct(), ["item_id"], name="place"))
    placed = join_bounded(inter, places, ["item_id"])
    rated = placed.groupBy("user_id").agg(F.sort_array(F.collect_set(F.col("place").cast("int"))).alias("items"))
    rated = cut_lineage(rated.where("size(items) > 1").select("items"))
    pairs = rated.agg(F.sum(F.size("items").cast("long") * (F.size("items") - 1) / 2)).first()[0] or 0
    tasks = max(inter.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS_PER_TASK))
    few = rated.where(F.size("items") <= block).repartition(tasks).select("items", F.posexplode("items").alias("at", "a"))
    within = few.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    last = F.floor((F.size("items") - 1) / block).cast("int")
    blocks = rated.where(F.size("items") > block).select("items", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("one"))
    blocks = blocks.select("items", "one", F.explode(F.sequence("one", "last")).alias("other")).select(
        *[F.slice("items", F.col(c) * block + 1, F.lit(block)).alias(c) for c in ("one", "other")]
    ).repartition(tasks)
    across = blocks.select("other", F.explode("one").alias("a")).select("a", F.explode("other").alias("b")).where("a < b")
    counted = within.unionByName(across).groupBy("a", "b").agg(F.count(F.lit(1)).alias("users"))
    for side in ("a", "b"):
        names = places.select(F.col("place").cast("int").alias(side), F.col("item_id").alias(f"item_{side}"))
        counted = join_bounded(counted, names, [side])
    return counted.select("item_a", "item_b", "users")


def items_per_user(inter: DataFrame, item: str = "item_id") -> DataFrame:
    """``user_id, items`` (distinct, sorted) and ``n_items``; pairs are deduplicated first."""
    pairs = inter.select("user_id", item).distinct()
    agg = pairs.groupBy("user_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    return agg.withColumn("n_items", F.size("items"))
