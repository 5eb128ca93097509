"""Entity feature vectors: z-scored numeric attributes and one-hot categorical ones.

Statistics are fitted over the given entities, each counted once, and are returned as
small tables so a model can store them and apply them again at prediction time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagement.functions.ranking import global_rank
from engagement.functions.skew import join_bounded

MIN_SD = 1e-7


def fit_standardizer(entities: DataFrame, col: str) -> DataFrame:
    """One row ``mean, sd``: population statistics over non-null values."""
    x = F.col(col).cast("double")
    return entities.agg(F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd"))


def standardize(entities: DataFrame, col: str, stats: DataFrame, out: str = "z") -> DataFrame:
    """``(x - mean) / max(sd, 1e-7)``; null stays null."""
    return entities.crossJoin(F.broadcast(stats.select("mean", "sd"))).withColumn(
        out,
        (F.col(col).cast("double") - F.col("mean")) / F.greatest(F.coalesce(F.col("sd"), F.lit(0.0)), F.lit(MIN_SD)),
    ).drop("mean", "sd")


def fit_vocabulary(entities: DataFrame, col: str) -> DataFrame:
    """``value, slot``: distinct non-null values, most frequent first, ties by value
    descending (case and spaces count)."""
    counts = entities.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    ranked = global_rank(counts, [F.col("_n").desc(), F.col("value").desc()], name="slot", partitions=1)
    return ranked.select("value", F.col("slot").cast("int").alias("slot"))


def one_hot(entities: DataFrame, col: str, vocab: DataFrame, out: str = "vector") -> DataFrame:
    """A full one-hot array of the vocabulary's length; all zeros for null. A value
    outside the vocabulary is an error, since no slot is reserved for it."""
    size = vocab.agg(F.count(F.lit(1)).alias("_size"))
    v = vocab.select(F.col("value").alias(col), F.col("slot").alias("_slot"))
    joined = join_bounded(entities, v, [col], "left").crossJoin(F.broadcast(size))
    checked = F.when(
        F.col(col).isNotNull() & F.col("_slot").isNull(),
        F.raise_error(F.concat(F.lit(f"value outside the vocabulary of {col}: "), F.col(col))),
    ).otherwise(F.col("_slot"))
    vec = F.transform(
        F.sequence(F.lit(0), F.col("_size") - 1),
        lambda i: F.when(i == F.coalesce(checked, F.lit(-1)), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    vec = F.when(F.col("_size") > 0, vec).otherwise(F.array().cast("array<double>"))
    return joined.withColumn(out, vec).drop("_slot", "_size")


def feature_vectors(
    entities: DataFrame, key: str, numeric: list[str], categorical: list[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """``key, features``: features concatenated in name order; numeric ones z-scored (null
    gives 0), categorical ones one-hot (null gives zeros). Returns the fitted statistics
    by feature name too."""
    stats: dict[str, DataFrame] = {}
    df = entities
    parts = []
    for name in sorted(numeric + categorical):
        if name in numeric:
            st = fit_standardizer(entities, name)
            stats[name] = st
            df = standardize(df, name, st, out=f"_f_{name}")
            parts.append(F.array(F.coalesce(F.col(f"_f_{name}"), F.lit(0.0))))
        else:
            vocab = fit_vocabulary(entities, name)
            stats[name] = vocab
            df = one_hot(df, name, vocab, out=f"_f_{name}")
            parts.append(F.col(f"_f_{name}"))
    feats = F.concat(*parts) if parts else F.array().cast("array<double>")
    return df.select(key, feats.alias("features")), stats
