"""Jobs over the game store exports: ``game_ratings`` (interactions), ``gamers`` and
``games`` (attributes) and ``baskets``. Each takes ``(spark, folder)``.

Ratings become interactions ``user = user_id, item = game_id, score = rating`` in
``line_no`` order. Preparation drops users with too few rows, then items with too few rows
counted once after that, indexes both by first appearance and keeps the attributes of the
survivors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.functions.storage import new_run_dir
from engagement.operators import features as FT
from engagement.operators import interactions as I
from engagement.operators import profile as P
from engagement.settings import RecommenderSettings
from engagement.sources.tables import read_table

DEFAULTS = RecommenderSettings()
USER_ATTRS = ["age", "gender"]
ITEM_ATTRS = ["category", "difficulty", "created_at_ms"]


def rating_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return I.scan_rating_interactions(read_table(spark, folder, "game_ratings"))


def gamer_table(spark: SparkSession, folder: str) -> DataFrame:
    return I.latest_attributes(read_table(spark, folder, "gamers"), "id", USER_ATTRS)


def game_table(spark: SparkSession, folder: str) -> DataFrame:
    return I.latest_attributes(read_table(spark, folder, "games"), "id", ITEM_ATTRS)


@dataclass
class Prepared:
    """Filtered interactions with the heavy users and items found while filtering."""

    inter: DataFrame
    heavy_users: DataFrame
    heavy_items: DataFrame


def filtered(
    spark: SparkSession, folder: str, settings: RecommenderSettings = DEFAULTS, inter: DataFrame | None = None
) -> Prepared:
    """Filters ``inter``, by default all ratings of the folder."""
    inter = rating_interactions(spark, folder) if inter is None else inter
    users = I.key_stats(inter, "user_id")
    kept_users = I.filter_sparse(inter, "user_id", settings.min_user_rows, users)
    items = I.key_stats(kept_users, "item_id")
    kept = I.filter_sparse(kept_users, "item_id", settings.min_item_rows, items)
    return Prepared(kept, users.heavy, items.heavy)


_INTER_SQL = """
WITH inter AS (
    SELECT line_no AS ord, user_id, game_id, CAST(rating AS DOUBLE) AS score FROM game_ratings
), f1 AS (
    SELECT * FROM inter WHERE user_id IN (SELECT user_id FROM inter GROUP BY user_id HAVING count(*) >= 2)
), kept AS (
    SELECT * FROM f1 WHERE game_id IN (SELECT game_id FROM f1 GROUP BY game_id HAVING count(*) >= 50)
), gamer_attrs AS (
    SELECT id, age, gender FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS r FROM gamers) WHERE r = 1
), game_attrs AS (
    SELECT id, category, difficulty, created_at_ms FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS r FROM games) WHERE r = 1
), user_index AS (
    SELECT user_id AS id, CAST(row_number() OVER (ORDER BY min(ord)) - 1 AS INTEGER) AS idx
    FROM kept GROUP BY user_id
), item_index AS (
    SELECT game_id AS id, CAST(row_number() OVER (ORDER BY min(ord)) - 1 AS INTEGER) AS idx
    FROM kept GROUP BY game_id
)
"""


def _game_cols(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("item_id", "game_id")


def scan_rating_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return _game_cols(rating_interactions(spark, folder)).select("user_id", "game_id", "score", "ord")


SCAN_RATING_INTERACTIONS_SQL = """
SELECT user_id, game_id, CAST(rating AS DOUBLE) AS score, line_no AS ord FROM game_ratings
"""


def scan_basket_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return _game_cols(I.scan_basket_interactions(read_table(spark, folder, "baskets")))


SCAN_BASKET_INTERACTIONS_SQL = """
SELECT line_no, CAST(pos - 1 AS INTEGER) AS pos, id AS user_id, token AS game_id, CAST(NULL AS DOUBLE) AS score
FROM (SELECT line_no, id, unnest(string_split(fields, ' ')) AS token,
             generate_subscripts(string_split(fields, ' '), 1) AS pos
      FROM baskets WHERE fields IS NOT NULL)
WHERE token <> ''
"""


def gamer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return gamer_table(spark, folder)


GAMER_ATTRIBUTES_SQL = _INTER_SQL + "SELECT id, age, gender FROM gamer_attrs"


def game_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return game_table(spark, folder)


GAME_ATTRIBUTES_SQL = _INTER_SQL + "SELECT id, category, difficulty, created_at_ms FROM game_attrs"


def filter_sparse_users(spark: SparkSession, folder: str, n: int = DEFAULTS.min_user_rows) -> DataFrame:
    kept = I.filter_sparse_users(rating_interactions(spark, folder), n)
    return _game_cols(kept).select("ord", "user_id", "game_id", "score")


FILTER_SPARSE_USERS_SQL = _INTER_SQL + "SELECT ord, user_id, game_id, score FROM f1"


def filter_sparse_items(spark: SparkSession, folder: str) -> DataFrame:
    return _game_cols(filtered(spark, folder).inter).select("ord", "user_id", "game_id", "score")


FILTER_SPARSE_ITEMS_SQL = _INTER_SQL + "SELECT ord, user_id, game_id, score FROM kept"


def entity_indexes(prep: Prepared) -> tuple[DataFrame, DataFrame]:
    return I.index_entities(prep.inter, "user_id"), I.index_entities(prep.inter, "item_id")


def index_entities(spark: SparkSession, folder: str) -> DataFrame:
    users, items = entity_indexes(filtered(spark, folder))
    return users.select(F.lit("user").alias("kind"), "id", "idx").unionByName(
        items.select(F.lit("item").alias("kind"), "id", "idx")
    )


INDEX_ENTITIES_SQL = _INTER_SQL + """
SELECT 'user' AS kind, id, idx FROM user_index UNION ALL SELECT 'item', id, idx FROM item_index
"""


def survivor_attributes(
    spark: SparkSession, folder: str, users: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Attributes of indexed users and items; a survivor without attributes fails the job."""

    def restrict(index: DataFrame, attrs: DataFrame, what: str) -> DataFrame:
        a = attrs.withColumn("_present", F.lit(True))
        joined = index.join(a, "id", "left")
        check = F.when(
            F.col("_present").isNull(), F.raise_error(F.concat(F.lit(f"no attributes for {what} "), F.col("id")))
        )
        return joined.withColumn("_check", check).filter(F.col("_check").isNull()).drop("_present", "_check")

    return (
        restrict(users, gamer_table(spark, folder), "user"),
        restrict(items, game_table(spark, folder), "item"),
    )


def restrict_attributes(spark: SparkSession, folder: str) -> DataFrame:
    users, items = entity_indexes(filtered(spark, folder))
    ua, ia = survivor_attributes(spark, folder, users, items)
    none_s, none_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    return ua.select(
        F.lit("user").alias("kind"), "id", "age", "gender", none_s.alias("category"), none_s.alias("difficulty")
    ).unionByName(
        ia.select(F.lit("item").alias("kind"), "id", none_i.alias("age"), none_s.alias("gender"), "category", "difficulty")
    )


RESTRICT_ATTRIBUTES_SQL = _INTER_SQL + """
SELECT 'user' AS kind, u.id, a.age, a.gender, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS difficulty
FROM user_index u JOIN gamer_attrs a ON a.id = u.id
UNION ALL
SELECT 'item', i.id, NULL, NULL, g.category, g.difficulty FROM item_index i JOIN game_attrs g ON g.id = i.id
"""


def index_interactions(
    spark: SparkSession, folder: str, settings: RecommenderSettings, out: str, inter: DataFrame | None = None
) -> DataFrame:
    """Writes ``user_index``, ``item_index`` and ``interactions`` under ``out`` and returns the
    interactions read back. Needs the ratings only."""
    prep = filtered(spark, folder, settings, inter)
    # The kept rows feed both indexes and the index join: filtered once, read three times.
    prep.inter.write.parquet(f"{out}/kept")
    prep = Prepared(spark.read.parquet(f"{out}/kept"), prep.heavy_users, prep.heavy_items)
    users, items = entity_indexes(prep)
    users.write.parquet(f"{out}/user_index")
    items.write.parquet(f"{out}/item_index")
    users = spark.read.parquet(f"{out}/user_index")
    items = spark.read.parquet(f"{out}/item_index")
    indexed = I.attach_indexes(prep.inter, users, items, prep.heavy_users, prep.heavy_items)
    indexed.write.parquet(f"{out}/interactions")
    return spark.read.parquet(f"{out}/interactions")


def prepare_tables(
    spark: SparkSession, folder: str, settings: RecommenderSettings = DEFAULTS, out: str | None = None,
    inter: DataFrame | None = None,
) -> tuple[DataFrame, str]:
    """The full preparation: indexed interactions, and ``user_attributes`` and
    ``item_attributes`` of those left. Returns the interactions and the folder."""
    out = out or new_run_dir(spark, "prepare_interactions")
    inter = index_interactions(spark, folder, settings, out, inter)
    indexes = [spark.read.parquet(f"{out}/{side}_index") for side in ("user", "item")]
    for side, attributes in zip(("user", "item"), survivor_attributes(spark, folder, *indexes)):
        attributes.write.parquet(f"{out}/{side}_attributes")
    return inter, out


def prepare_interactions(spark: SparkSession, folder: str) -> DataFrame:
    inter, _ = prepare_tables(spark, folder)
    return _game_cols(inter).select("ord", "user_id", "game_id", "user_idx", "item_idx", "score")


PREPARE_INTERACTIONS_SQL = _INTER_SQL + """
SELECT k.ord, k.user_id, k.game_id, u.idx AS user_idx, i.idx AS item_idx, k.score
FROM kept k JOIN user_index u ON u.id = k.user_id JOIN item_index i ON i.id = k.game_id
"""


def per_user_split(spark: SparkSession, folder: str) -> DataFrame:
    prep = filtered(spark, folder)
    split = I.per_user_split(prep.inter, DEFAULTS.val_fraction, prep.heavy_users)
    return _game_cols(split).select("ord", "user_id", "game_id", "split")


PER_USER_SPLIT_SQL = _INTER_SQL + """
SELECT ord, user_id, game_id,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY ord) - 1
                 < greatest(1, round_even(0.3 * count(*) OVER (PARTITION BY user_id), 0)) THEN 'val' ELSE 'train' END AS split
FROM kept
"""


def item_priors(spark: SparkSession, folder: str) -> DataFrame:
    return _game_cols(I.item_priors(filtered(spark, folder).inter))


ITEM_PRIORS_SQL = _INTER_SQL + """
SELECT game_id, coalesce(sum(score), 0) / (SELECT count(DISTINCT user_id) FROM kept) AS prior
FROM kept GROUP BY game_id
"""


def items_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return I.items_per_user(filtered(spark, folder).inter).select(
        "user_id", "items", F.col("n_items").cast("int").alias("n_items")
    )


ITEMS_PER_USER_SQL = _INTER_SQL + """
SELECT user_id, list(DISTINCT game_id ORDER BY game_id) AS items, CAST(count(DISTINCT game_id) AS INTEGER) AS n_items
FROM kept GROUP BY user_id
"""


def item_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How many users rated both games of each pair; a baseline to hold embeddings against."""
    return I.item_cooccurrence(filtered(spark, folder).inter).select(
        F.col("item_a").alias("game_a"), F.col("item_b").alias("game_b"), "users"
    )


ITEM_COOCCURRENCE_SQL = _INTER_SQL + """
, rated AS (SELECT DISTINCT user_id, game_id FROM kept)
SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS users
FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.game_id < b.game_id GROUP BY a.game_id, b.game_id
"""


def surviving_entities(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    prep = filtered(spark, folder)
    users = prep.inter.select(F.col("user_id").alias("id")).distinct()
    items = prep.inter.select(F.col("item_id").alias("id")).distinct()
    return (
        users.join(gamer_table(spark, folder), "id", "left"),
        items.join(game_table(spark, folder), "id", "left"),
    )


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    users, _ = surviving_entities(spark, folder)
    z = FT.standardize(users, "age", FT.fit_standardizer(users, "age"))
    return z.select(F.col("id").alias("user_id"), "z")


STANDARDIZE_FEATURES_SQL = _INTER_SQL + """
, su AS (SELECT a.* FROM (SELECT DISTINCT user_id FROM kept) k LEFT JOIN gamer_attrs a ON a.id = k.user_id)
SELECT id AS user_id,
       (age - (SELECT avg(age) FROM su)) / greatest(coalesce((SELECT stddev_pop(age) FROM su), 0), 1e-7) AS z
FROM su
"""


def one_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    _, items = surviving_entities(spark, folder)
    enc = FT.one_hot(items, "category", FT.fit_vocabulary(items, "category"))
    return enc.select(F.col("id").alias("game_id"), "vector")


_VOCAB_SQL = """
, su AS (SELECT k.user_id AS id, a.age, a.gender FROM (SELECT DISTINCT user_id FROM kept) k LEFT JOIN gamer_attrs a ON a.id = k.user_id)
, si AS (SELECT k.game_id AS id, a.category, a.difficulty FROM (SELECT DISTINCT game_id FROM kept) k LEFT JOIN game_attrs a ON a.id = k.game_id)
, vc AS (SELECT category AS value, row_number() OVER (ORDER BY count(*) DESC, category DESC) - 1 AS slot
         FROM si WHERE category IS NOT NULL GROUP BY category)
, vd AS (SELECT difficulty AS value, row_number() OVER (ORDER BY count(*) DESC, difficulty DESC) - 1 AS slot
         FROM si WHERE difficulty IS NOT NULL GROUP BY difficulty)
, vg AS (SELECT gender AS value, row_number() OVER (ORDER BY count(*) DESC, gender DESC) - 1 AS slot
         FROM su WHERE gender IS NOT NULL GROUP BY gender)
"""

ONE_HOT_FEATURES_SQL = _INTER_SQL + _VOCAB_SQL + """
SELECT si.id AS game_id,
       list_transform(range((SELECT count(*) FROM vc)), lambda i: CASE WHEN i = coalesce(vc.slot, -1) THEN 1.0 ELSE 0.0 END) AS vector
FROM si LEFT JOIN vc ON vc.value = si.category
"""


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    users, items = surviving_entities(spark, folder)
    uf, _ = FT.feature_vectors(users, "id", ["age"], ["gender"])
    itf, _ = FT.feature_vectors(items, "id", [], ["category", "difficulty"])
    return uf.select(F.lit("user").alias("kind"), "id", "features").unionByName(
        itf.select(F.lit("item").alias("kind"), "id", "features")
    )


FEATURE_VECTORS_SQL = _INTER_SQL + _VOCAB_SQL + """
SELECT 'user' AS kind, su.id,
       list_concat([coalesce((age - (SELECT avg(age) FROM su)) / greatest(coalesce((SELECT stddev_pop(age) FROM su), 0), 1e-7), 0.0)],
                   list_transform(range((SELECT count(*) FROM vg)), lambda i: CASE WHEN i = coalesce(vg.slot, -1) THEN 1.0 ELSE 0.0 END)) AS features
FROM su LEFT JOIN vg ON vg.value = su.gender
UNION ALL
SELECT 'item', si.id,
       list_concat(list_transform(range((SELECT count(*) FROM vc)), lambda i: CASE WHEN i = coalesce(vc.slot, -1) THEN 1.0 ELSE 0.0 END),
                   list_transform(range((SELECT count(*) FROM vd)), lambda i: CASE WHEN i = coalesce(vd.slot, -1) THEN 1.0 ELSE 0.0 END))
FROM si LEFT JOIN vc ON vc.value = si.category LEFT JOIN vd ON vd.value = si.difficulty
"""


# --- profiling (over all rating rows, unfiltered) --------------------------------------------

def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.dataset_counts(rating_interactions(spark, folder))


DATASET_COUNTS_SQL = """
SELECT count(*) AS interactions, count(DISTINCT user_id) AS users, count(DISTINCT game_id) AS items FROM game_ratings
"""


def score_range(spark: SparkSession, folder: str) -> DataFrame:
    return P.score_range(rating_interactions(spark, folder))


SCORE_RANGE_SQL = """
SELECT CAST(coalesce(min(rating), 1) AS DOUBLE) AS lo, CAST(coalesce(max(rating), 1) AS DOUBLE) AS hi FROM game_ratings
"""


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.score_histogram(rating_interactions(spark, folder))


def item_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.item_count_histogram(rating_interactions(spark, folder))


def user_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.user_count_histogram(rating_interactions(spark, folder))


def item_mean_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.item_mean_score_histogram(rating_interactions(spark, folder))


def interaction_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_interactions(rating_interactions(spark, folder))


def histogram_sql(values_sql: str) -> str:
    """Ten equal-width bins of the values of ``values_sql`` (a query with one column ``v``)."""
    return f"""
WITH vals AS (SELECT CAST(v AS DOUBLE) AS x FROM ({values_sql}) WHERE v IS NOT NULL),
st AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS cnt, CASE WHEN max(x) > min(x) THEN 10 ELSE 1 END AS nb,
              (max(x) - min(x)) / 10.0 AS w FROM vals HAVING count(*) > 0),
edges AS (SELECT CAST(b AS INTEGER) AS bin, mn + b * w AS lo, CASE WHEN b >= nb - 1 THEN mx ELSE mn + (b + 1) * w END AS hi
          FROM st, range(10) t(b) WHERE b < nb),
b0 AS (SELECT x, CASE WHEN mx > mn THEN least(floor((x - mn) / w), 9) ELSE 0 END AS b, mn, mx, nb, w FROM vals, st),
assigned AS (SELECT CASE WHEN x < mn + b * w THEN b - 1
                         WHEN b < nb - 1 AND x >= mn + (b + 1) * w THEN b + 1 ELSE b END AS bin FROM b0)
SELECT e.bin, e.lo, e.hi, CAST(count(a.bin) AS BIGINT) AS n FROM edges e LEFT JOIN assigned a ON a.bin = e.bin
GROUP BY e.bin, e.lo, e.hi
"""


SCORE_HISTOGRAM_SQL = histogram_sql("SELECT rating AS v FROM game_ratings")
ITEM_COUNT_HISTOGRAM_SQL = histogram_sql("SELECT count(*) AS v FROM game_ratings GROUP BY game_id")
USER_COUNT_HISTOGRAM_SQL = histogram_sql("SELECT count(*) AS v FROM game_ratings GROUP BY user_id")
ITEM_MEAN_SCORE_HISTOGRAM_SQL = histogram_sql(
    "SELECT avg(rating) AS v FROM game_ratings WHERE rating IS NOT NULL GROUP BY game_id"
)
INTERACTION_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS metric, * FROM ({histogram_sql(values)})"
    for name, values in [
        ("item_count", "SELECT count(*) AS v FROM game_ratings GROUP BY game_id"),
        ("user_count", "SELECT count(*) AS v FROM game_ratings GROUP BY user_id"),
        ("score", "SELECT rating AS v FROM game_ratings"),
        ("item_mean_score", "SELECT avg(rating) AS v FROM game_ratings WHERE rating IS NOT NULL GROUP BY game_id"),
    ]
)
