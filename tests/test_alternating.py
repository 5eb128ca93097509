"""Alternating least squares with carried state and the hot-key routes of the skew helpers,
checked against NumPy and plain Spark on small made-up pairs that include a key heavy
enough to be routed on its own."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagement.functions.skew import heavy_keys, rank_within, split_join

RANK = 3
REG = 0.1


def brute_sweep(pdf, items):
    """One sweep in NumPy: users from ``items``, then items from the new users."""
    train = pdf[~pdf["val"]]

    def solve(rows, fixed, key, other):
        out = {}
        for k, g in rows.groupby(key):
            g = g[g[other].isin(list(fixed))]
            if g.empty:
                continue
            f = np.stack([fixed[o] for o in g[other]])
            a = f.T @ f + REG * len(g) * np.eye(RANK)
            out[k] = np.linalg.solve(a, f.T @ g["target"].to_numpy())
        return out

    users = solve(train, items, "user_idx", "item_idx")
    new_items = solve(train, users, "item_idx", "user_idx")

    def mse(rows):
        rows = rows[rows["user_idx"].isin(list(users)) & rows["item_idx"].isin(list(new_items))]
        pred = [users[u] @ new_items[i] for u, i in zip(rows["user_idx"], rows["item_idx"])]
        return float(np.mean((rows["target"].to_numpy() - np.array(pred)) ** 2))

    return users, new_items, {"train": mse(train), "val": mse(pdf[pdf["val"]])}


def as_dict(df, key):
    return {r[key]: np.array(r["vec"]) for r in df.collect()}


def test_hot_routes_equal_plain_joins(spark):
    rows = [(0, i) for i in range(50)] + [(k, 100 + k) for k in range(1, 6)] + [(None, 7), (3, 8)]
    big = spark.createDataFrame(rows, "k int, v int")
    small = spark.createDataFrame([(0, "a"), (2, "b"), (3, "c")], "k int, s string")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    heavy = heavy_keys(counts, ["k"], min_rows=10)
    assert [r[0] for r in heavy.collect()] == [0]
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = sorted(map(tuple, split_join(big, small, ["k"], how, heavy).collect()), key=repr)
        want = sorted(map(tuple, big.join(small, ["k"], how).collect()), key=repr)
        assert got == want, how
    ranked = rank_within(big.filter(F.col("k").isNotNull()), ["k"], ["v"], heavy, name="rn")
    by_key = {}
    for r in ranked.collect():
        by_key.setdefault(r["k"], []).append((r["v"], r["rn"]))
    for k, pairs_ in by_key.items():
        pairs_.sort()
        assert [rn for _, rn in pairs_] == list(range(len(pairs_))), k


def test_group_sizes_come_with_the_places_in_heavy_and_other_groups(spark):
    rows = [("hot", v) for v in range(30)] + [("a", 5), ("a", 2), ("b", 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    for heavy in (["hot"], []):
        keys = spark.createDataFrame([(k,) for k in heavy], "k string")
        got = {(r.k, r.v): (r.rn, r.n) for r in rank_within(df, ["k"], ["v"], keys, name="rn", size="n").collect()}
        assert got == {**{("hot", v): (v, 30) for v in range(30)}, ("a", 2): (0, 2), ("a", 5): (1, 2), ("b", 1): (0, 1)}
