"""Deterministic, partition-independent pseudo-random draws.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on a different cluster
size draws different rows. These helpers hash the seed, a purpose string and the row's own
keys instead, which makes every draw reproducible and checkable by value in SQL:
``hash60`` is the first 15 hex digits of an MD5 as a non-negative long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = 2**52


def hash60(seed: int, purpose: str, *keys: Column | str) -> Column:
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit(""))
        for k in keys
    ]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A double in (0, 1) from ``hash60``."""
    return ((hash60(seed, purpose, *keys) % F.lit(TWO_52)) + F.lit(0.5)) / F.lit(float(TWO_52))


def draw_below(seed: int, purpose: str, n: Column, *keys: Column | str) -> Column:
    """A uniform integer in [0, n) (n a positive long column)."""
    return hash60(seed, purpose, *keys) % n


def standard_normal(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = uniform(seed, purpose + ":u1", *keys)
    u2 = uniform(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
