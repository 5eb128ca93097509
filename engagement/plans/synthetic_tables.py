"""Jobs that generate, rate and export game-store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagement.functions.storage import new_run_dir
from engagement.operators import synthetic as G
from engagement.plans.ratings import game_table, gamer_table
from engagement.sources.tables import read_table

CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def preference_ratings(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Rate one uniform game for every gamer (pairs grow with the tables)."""
    users = gamer_table(spark, folder)
    items = game_table(spark, folder)
    pairs = G.uniform_pairs(users, items, users.count(), seed)
    rated = G.rate_pairs(pairs, seed)
    return rated.select("user_id", "game_id", "age", "gender", "category", "difficulty", "rating")


def generate_ratings(spark: SparkSession, folder: str, n: int = G.N_RATINGS, seed: int = 0) -> DataFrame:
    return G.generate_ratings(gamer_table(spark, folder), game_table(spark, folder), n, seed)


def write_tables_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write gamers, games and ratings as CSV folders with headers, read them back and
    check each holds the same multiset of rows; one row per file with the rows written."""
    out = new_run_dir(spark, "tables_csv")
    tables = {
        "users.csv": read_table(spark, folder, "gamers").select("id", "age", "gender"),
        "games.csv": read_table(spark, folder, "games").select("id", "category", "difficulty", "created_at_ms"),
        "user_ratings.csv": read_table(spark, folder, "game_ratings").select("user_id", "game_id", "rating", "timestamp_ms"),
    }
    counts = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        df.write.options(**CSV_OPTIONS).csv(path)
        back = spark.read.options(**CSV_OPTIONS).schema(df.schema).csv(path)
        if back.exceptAll(df).limit(1).count() or df.exceptAll(back).limit(1).count():
            raise RuntimeError(f"{name} did not read back unchanged")
        counts.append((name, back.count()))
    return spark.createDataFrame(counts, "file string, rows bigint")


WRITE_TABLES_CSV_SQL = """
SELECT 'users.csv' AS file, count(*) AS rows FROM gamers
UNION ALL SELECT 'games.csv', count(*) FROM games
UNION ALL SELECT 'user_ratings.csv', count(*) FROM game_ratings
"""


def synthetic_store(spark: SparkSession, end_ms: int, users: int = G.N_USERS, games: int = G.N_GAMES,
                    ratings: int = G.N_RATINGS, seed: int = 0) -> dict[str, DataFrame]:
    """A whole store: ``users``, ``games`` and ``ratings`` DataFrames."""
    u = G.generate_users(spark, users, seed)
    g = G.generate_items(spark, end_ms, games, seed=seed)
    return {"users": u, "games": g, "ratings": G.generate_ratings(u, g, ratings, seed)}


__all__ = ["preference_ratings", "generate_ratings", "write_tables_csv", "synthetic_store"]
