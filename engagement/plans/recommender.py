"""Recommender jobs over the game store exports: sampled training pairs, embedding
training with early stopping, the production model, persistence and the default run that
writes each user's best unseen games.

Interactions are prepared once (filters, indexes, attributes; see ``plans.ratings``) and
written; everything after reads those tables, so retries never rebuild the indexes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.functions.ranking import global_rank
from engagement.functions.storage import cut_lineage, new_run_dir
from engagement.operators import alternating as AL
from engagement.operators import embeddings as EM
from engagement.operators import features as FT
from engagement.operators import interactions as I
from engagement.operators import ranking_quality as Q
from engagement.operators import retrieval as T
from engagement.operators import sampling as S
from engagement.plans.ratings import DEFAULTS, game_table, index_interactions, prepare_tables
from engagement.settings import RecommenderSettings
from engagement.sources.model_store import publish_model, saved_model
from engagement.sources.recommendations import read_ranked_json, write_ranked_json
from engagement.sources.tables import read_table


@dataclass
class Context:
    spark: SparkSession
    out: str
    inter: DataFrame  # ord, user_id, item_id, user_idx, item_idx, score
    users: DataFrame  # id, idx
    items: DataFrame  # id, idx
    n_items: int
    priors: DataFrame  # item_idx, prior
    user_features: DataFrame  # user_idx, features
    item_features: DataFrame  # item_idx, features
    settings: RecommenderSettings


def prepare_context(
    spark: SparkSession, folder: str, settings: RecommenderSettings = DEFAULTS, ratings: DataFrame | None = None
) -> Context:
    """Prepares ``ratings`` (interactions), by default all of the folder."""
    out = new_run_dir(spark, "recommender")
    inter, prep = prepare_tables(spark, folder, settings, f"{out}/prepared", ratings)
    users = spark.read.parquet(f"{prep}/user_index")
    items = spark.read.parquet(f"{prep}/item_index")
    ua = spark.read.parquet(f"{prep}/user_attributes")
    ia = spark.read.parquet(f"{prep}/item_attributes")
    uf, ustats = FT.feature_vectors(ua, "idx", ["age"], ["gender"])
    itf, istats = FT.feature_vectors(ia, "idx", [], ["category", "difficulty"])
    uf.write.parquet(f"{out}/user_features")
    itf.write.parquet(f"{out}/item_features")
    for name, st in {**{f"user_{k}": v for k, v in ustats.items()}, **{f"item_{k}": v for k, v in istats.items()}}.items():
        st.write.parquet(f"{out}/feature_stats/{name}")
    priors = I.item_priors(inter.select("user_id", "item_idx", "score"), key="item_idx")
    priors.write.parquet(f"{out}/priors")
    return Context(
        spark, out, inter, users, items, items.count(), spark.read.parquet(f"{out}/priors"),
        spark.read.parquet(f"{out}/user_features").withColumnRenamed("idx", "user_idx"),
        spark.read.parquet(f"{out}/item_features").withColumnRenamed("idx", "item_idx"),
        settings,
    )


def _scaled(pairs: DataFrame, s: RecommenderSettings) -> DataFrame:
    if s.score_scaling_factor:
        return pairs.withColumn("target", F.col("target") / F.lit(float(s.score_scaling_factor)))
    return pairs


def epoch_pairs(ctx: Context, inter: DataFrame, epoch: int, known: DataFrame | None = None) -> DataFrame:
    s = ctx.settings
    return S.training_batches(
        inter, ctx.n_items, ctx.priors, epoch, s.seed, s.batch_size, s.negative_fraction, s.integer_targets, known
    )


def sample_pairs(ctx: Context, inter: DataFrame, name: str, known: DataFrame | None = None) -> DataFrame:
    """Every interaction and as many negatives as the settings ask for, written once so that
    every fit sees the same rows."""
    c = ctx.settings
    df = S.fitting_pairs(inter, ctx.n_items, ctx.priors, c.seed, c.negative_fraction, c.integer_targets, known)
    df.write.parquet(f"{ctx.out}/{name}")
    return _scaled(ctx.spark.read.parquet(f"{ctx.out}/{name}"), ctx.settings)


# --- samplers ---------------------------------------------------------------------------------

def sample_negatives(spark: SparkSession, folder: str, n: int | None = None, seed: int = DEFAULTS.seed) -> DataFrame:
    out = new_run_dir(spark, "sample_negatives")
    inter = index_interactions(spark, folder, DEFAULTS, out)
    priors = I.item_priors(inter.select("user_id", "item_idx", "score"), key="item_idx")
    n = inter.count() if n is None else n
    return S.sample_negatives(inter, spark.read.parquet(f"{out}/item_index").count(), priors, n, seed)


def sample_positives(spark: SparkSession, folder: str, n: int | None = None, seed: int = DEFAULTS.seed) -> DataFrame:
    inter = index_interactions(spark, folder, DEFAULTS, new_run_dir(spark, "sample_positives"))
    return S.sample_positives(inter, inter.count() if n is None else n, seed)


def training_batches(spark: SparkSession, folder: str, settings: RecommenderSettings = DEFAULTS) -> DataFrame:
    """One epoch of batches, each pair with the feature vectors of its user and game."""
    ctx = prepare_context(spark, folder, settings)
    pairs = epoch_pairs(ctx, ctx.inter, 0)
    with_features = S.attach_features(pairs, ctx.user_features, ctx.item_features)
    return with_features.select(
        "batch", "slot", "user_idx", "item_idx", "target", "negative", "user_features", "item_features"
    )


def full_dataset(spark: SparkSession, folder: str) -> DataFrame:
    ctx = prepare_context(spark, folder)
    return epoch_pairs(ctx, ctx.inter, 0).select("batch", "slot", "user_idx", "item_idx", "target")


def split_interactions(ctx: Context, ids: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Training and validation rows by their indexes, and the columns ``ids`` if they are wanted.
    Ids are long texts, so rows are dealt out and ordered without them."""
    rows = ctx.inter.select("ord", *ids, "user_idx", "item_idx", "score")
    split = I.per_user_split(rows, ctx.settings.val_fraction, key="user_idx")
    split.write.parquet(f"{ctx.out}/split")
    s = ctx.spark.read.parquet(f"{ctx.out}/split")
    return s.filter(F.col("split") == "train"), s.filter(F.col("split") == "val")


def train_val_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Training and validation pairs sampled separately; priors and features come from all
    rows, and negatives exclude only the same split's items."""
    ctx = prepare_context(spark, folder)
    train, val = split_interactions(ctx)
    t = epoch_pairs(ctx, train, 0).withColumn("split", F.lit("train"))
    v = epoch_pairs(ctx, val, 0).withColumn("split", F.lit("val"))
    return t.unionByName(v).select("split", "batch", "slot", "user_idx", "item_idx", "target", "negative")


# --- training ---------------------------------------------------------------------------------

def fit_id_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    ctx = prepare_context(spark, folder)
    s = ctx.settings
    pairs = sample_pairs(ctx, ctx.inter, "pairs_all")
    model = EM.fit_id_embeddings(pairs, s.rank, s.max_epochs, s.reg_param, s.seed)
    u, i = EM.factor_table(model)
    return u.select(F.lit("user").alias("kind"), F.col("user_idx").alias("idx"), "vec").unionByName(
        i.select(F.lit("item").alias("kind"), F.col("item_idx").alias("idx"), "vec")
    )


def train_validation_model(spark: SparkSession, folder: str, ctx: Context | None = None) -> DataFrame:
    """Epochs of alternating least squares on the training split, each one sweep that
    continues from the item vectors the epoch before wrote. Stops once the last
    ``patience`` epochs are all no better than the best before them, and saves the best
    epoch's factors under ``validation_best`` (its users solved again from the item
    vectors that epoch started from)."""
    ctx = ctx or prepare_context(spark, folder)
    s = ctx.settings
    train, val = split_interactions(ctx)
    train_pairs = sample_pairs(ctx, train, "pairs_train")
    val_pairs = sample_pairs(ctx, val, "pairs_val")
    heavy_users = I.key_stats(train_pairs, "user_idx").heavy
    heavy_items = I.key_stats(train_pairs, "item_idx").heavy
    both = train_pairs.withColumn("val", F.lit(False)).unionByName(val_pairs.withColumn("val", F.lit(True)))
    partitions = AL.solve_partitions(both.count(), spark.sparkContext.defaultParallelism)
    start = f"{ctx.out}/validation_epochs/0"
    AL.initial_vectors(train_pairs.select("item_idx").distinct(), "item_idx", s.rank, s.seed).write.parquet(
        f"{start}/items/vectors")
    items = spark.read.parquet(f"{start}/items/vectors")
    history: list[tuple[int, float | None, float | None]] = []
    best, best_epoch = None, None
    for epoch in range(1, s.max_epochs + 1):
        state = f"{ctx.out}/validation_epochs/{epoch}"
        _, items, losses = AL.sweep(
            both, items, s.rank, s.reg_param, heavy_users, heavy_items, state, partitions=partitions
        )
        tl, vl = losses["train"], losses["val"]
        history.append((epoch, tl, vl))
        if vl is not None and (best is None or vl < best):
            best, best_epoch = vl, epoch
        if epoch > s.patience:
            earlier = [h[2] for h in history[: epoch - s.patience] if h[2] is not None]
            recent = [h[2] for h in history[epoch - s.patience:]]
            if earlier and all(r is not None and r >= min(earlier) for r in recent):
                break
    if best_epoch is not None:
        saved = f"{ctx.out}/validation_best"
        before = spark.read.parquet(f"{ctx.out}/validation_epochs/{best_epoch - 1}/items/vectors")
        users = AL.users_from(
            both, before, s.rank, s.reg_param, heavy_users, heavy_items, f"{saved}/solve", partitions=partitions,
            write=False,
        )
        users.select("user_idx", "vec").write.parquet(f"{saved}/user_factors")
        best_items = spark.read.parquet(f"{ctx.out}/validation_epochs/{best_epoch}/items/vectors")
        best_items.select("item_idx", "vec").write.parquet(f"{saved}/item_factors")
    return spark.createDataFrame(history, "epoch int, train_loss double, val_loss double")


def fit_production(ctx: Context) -> EM.EmbeddingModel:
    """Fit on all prepared rows for the full budget and blend with the feature maps."""
    s = ctx.settings
    pairs = sample_pairs(ctx, ctx.inter, "pairs_all")
    model = EM.fit_id_embeddings(pairs, s.rank, s.max_epochs, s.reg_param, s.seed)
    uf, itf = EM.factor_table(model)
    wu = EM.fit_feature_map(uf, ctx.user_features, "user_idx", s.feature_ridge)
    wi = EM.fit_feature_map(itf, ctx.item_features, "item_idx", s.feature_ridge)
    users = EM.blend_embeddings(ctx.spark, ctx.users, "user_idx", uf, ctx.user_features, wu, s.feature_blend, s.rank)
    items = EM.blend_embeddings(ctx.spark, ctx.items, "item_idx", itf, ctx.item_features, wi, s.feature_blend, s.rank)
    return EM.EmbeddingModel(users, items, wu, wi)


def train_production(ctx: Context) -> EM.EmbeddingModel:
    """The production model, saved under ``production`` and read back."""
    model = fit_production(ctx)
    save_embeddings(ctx, model.users, model.items, f"{ctx.out}/production")
    return EM.EmbeddingModel(
        ctx.spark.read.parquet(f"{ctx.out}/production/user_embeddings"),
        ctx.spark.read.parquet(f"{ctx.out}/production/item_embeddings"),
        model.user_map, model.item_map,
    )


def save_embeddings(ctx: Context, users: DataFrame, items: DataFrame, path: str) -> None:
    """Embeddings with their indexes and the feature statistics they were built with."""
    users.write.parquet(f"{path}/user_embeddings")
    items.write.parquet(f"{path}/item_embeddings")
    ctx.users.write.parquet(f"{path}/user_index")
    ctx.items.write.parquet(f"{path}/item_index")
    for name in ("user_age", "user_gender", "item_category", "item_difficulty"):
        ctx.spark.read.parquet(f"{ctx.out}/feature_stats/{name}").write.parquet(f"{path}/feature_stats/{name}")
    for side in ("user", "item"):
        ctx.spark.read.parquet(f"{ctx.out}/{side}_features").write.parquet(f"{path}/{side}_features")


def entity_table(spark: SparkSession, path: str) -> DataFrame:
    """``kind, id, idx, embedding`` read from a saved model, with its stored indexes."""
    tables = ("user_index", "user_embeddings", "item_index", "item_embeddings")
    return entities(*[spark.read.parquet(f"{path}/{name}") for name in tables])


def entities(users: DataFrame, user_vectors: DataFrame, items: DataFrame, item_vectors: DataFrame) -> DataFrame:
    u = users.join(user_vectors.withColumnRenamed("user_idx", "idx"), "idx")
    i = items.join(item_vectors.withColumnRenamed("item_idx", "idx"), "idx")

    def shape(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "id", F.col("idx").cast("int").alias("idx"),
                         F.transform("vec", lambda x: x.cast("float")).alias("embedding"))
    return shape(u, "user").unionByName(shape(i, "item"))


def fit_feature_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    ctx = prepare_context(spark, folder)
    train_production(ctx)
    return entity_table(spark, f"{ctx.out}/production")


def train_production_model(spark: SparkSession, folder: str) -> DataFrame:
    return fit_feature_embeddings(spark, folder)


def embed_entities(spark: SparkSession, folder: str) -> DataFrame:
    return fit_feature_embeddings(spark, folder)


def persist_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the saved model in a new session and compare index and embedding per entity with
    the fitted model, which is not read from the saved files."""
    ctx = prepare_context(spark, folder)
    model = fit_production(ctx)
    before = cut_lineage(entities(ctx.users, model.users, ctx.items, model.items))
    save_embeddings(ctx, model.users, model.items, f"{ctx.out}/production")
    other = spark.newSession()
    after = entity_table(other, f"{ctx.out}/production").select(
        "kind", "id", F.col("idx").alias("idx_after"), F.col("embedding").alias("emb_after"))
    joined = before.join(after, ["kind", "id"], "full")
    same = F.coalesce((F.col("idx") == F.col("idx_after")) & (F.col("embedding") == F.col("emb_after")), F.lit(False))
    return joined.select("kind", "id", F.coalesce("idx", "idx_after").alias("idx"), same.alias("same"))


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """One row: how much of the catalogue the users' lists show, and how unequally."""
    ctx = prepare_context(spark, folder)
    model = train_production(ctx)
    recs = T.recommend_top_n(model.users, model.items, ctx.inter.select("user_idx", "item_idx"), ctx.settings.top_n)
    listed = recs.groupBy(F.col("item_idx").alias("idx")).agg(F.count(F.lit(1)).alias("appearances"))
    shown = game_table(spark, folder).select("id").join(ctx.items.join(listed, "idx"), "id", "left")
    users = ctx.users.agg(F.count(F.lit(1)).alias("users"))
    return users.crossJoin(T.catalogue_coverage(shown))


def recommendation_run(spark: SparkSession, folder: str, settings: RecommenderSettings = DEFAULTS) -> DataFrame:
    """Prepare, validate with early stopping, retrain on everything, and write each user's
    best unseen games as JSON Lines; returns the ranked rows read back."""
    ctx = prepare_context(spark, folder, settings)
    train_validation_model(spark, folder, ctx)
    model = train_production(ctx)
    known = ctx.inter.select("user_idx", "item_idx")
    recs = T.recommend_top_n(model.users, model.items, known, ctx.settings.top_n)
    return written_lists(spark, recs, ctx.users, ctx.items, f"{ctx.out}/recommendations")


def written_lists(spark: SparkSession, recs: DataFrame, users: DataFrame, items: DataFrame, path: str) -> DataFrame:
    """Write ranked lists as JSON Lines with the entities' own ids; returns
    ``user_id, rank, game_id, score`` read back."""
    named = (
        recs.join(users.select(F.col("idx").alias("user_idx"), F.col("id").alias("user_id")), "user_idx")
        .join(items.select(F.col("idx").alias("item_idx"), F.col("id").alias("game_id")), "item_idx")
    )
    write_ranked_json(named, path, user="user_id", item="game_id")
    back = read_ranked_json(spark, path)
    return back.select(
        F.col("user").alias("user_id"),
        F.posexplode(F.arrays_zip(F.col("items").alias("g"), F.col("scores").alias("s"))),
    ).select("user_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.g").alias("game_id"),
             F.col("col.s").alias("score"))


# --- saved models -----------------------------------------------------------------------------

#: Ratings of the last days before the latest one are what a refresh meets as new.
FRESH_MS = 30 * 86_400_000


def saved_recommender(spark: SparkSession, folder: str, settings: RecommenderSettings = DEFAULTS) -> str | None:
    """The folder of the saved model for these tables and settings. Where there is none, one is
    trained on the ratings older than ``FRESH_MS`` and published; None if no game has enough of
    them."""
    path = saved_model(spark, "recommender", folder, settings)
    if path is None:
        ratings = read_table(spark, folder, "game_ratings")
        latest = ratings.agg(F.max("timestamp_ms")).first()[0] or 0
        old = I.scan_rating_interactions(ratings.where(F.col("timestamp_ms") <= latest - FRESH_MS))
        ctx = prepare_context(spark, folder, settings, old)
        if ctx.n_items == 0:
            return None
        train_production(ctx)
        path = f"{ctx.out}/production"
        publish_model(spark, "recommender", folder, settings, path)
    return path


def recommendation_refresh(spark: SparkSession, folder: str, settings: RecommenderSettings = DEFAULTS) -> DataFrame:
    """Every learned user's best games after new ratings arrived, by the saved model.

    Nothing is trained when a model is saved. Games that a user has rated since then leave the
    list; users and games that the model has not learned have no part in it."""
    path = saved_recommender(spark, folder, settings)
    if path is None:
        return spark.createDataFrame([], "user_id string, rank int, game_id string, score double")
    users, items, user_vectors, item_vectors = (
        spark.read.parquet(f"{path}/{name}") for name in ("user_index", "item_index", "user_embeddings", "item_embeddings")
    )
    rated = read_table(spark, folder, "game_ratings").select(F.col("user_id"), F.col("game_id")).distinct()
    known = rated.join(users.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx")), "user_id").join(
        items.select(F.col("id").alias("game_id"), F.col("idx").alias("item_idx")), "game_id"
    )
    recs = T.recommend_top_n(user_vectors, item_vectors, known.select("user_idx", "item_idx"), settings.top_n)
    return written_lists(spark, recs, users, items, f"{new_run_dir(spark, 'recommendation_refresh')}/recommendations")


# --- quality of the lists ---------------------------------------------------------------------

def recommender_evaluation(spark: SparkSession, folder: str, settings: RecommenderSettings = DEFAULTS) -> DataFrame:
    """``metric, users, popularity, cooccurrence, embedding``: recall and NDCG of each user's
    best games, learned from the training split, against the games of the validation split.

    The popular games and those that share users with the user's own are what the embeddings
    must beat. Users whose validation games all stand in their training rows are left out."""
    ctx = prepare_context(spark, folder, settings)
    train, val = split_interactions(ctx, ("user_id", "item_id"))
    taken = cut_lineage(train.select("user_id", "item_id").distinct())
    wanted = cut_lineage(val.select("user_id", "item_id").distinct().join(taken, ["user_id", "item_id"], "left_anti"))
    names = global_rank(ctx.items.select(F.col("id").alias("item_id")), ["item_id"], name="place")
    popular = ctx.items.select(F.col("id").alias("item_id")).join(
        taken.groupBy("item_id").agg(F.count(F.lit(1)).alias("users")), "item_id", "left"
    )
    popular = global_rank(popular.select("item_id", (-F.coalesce("users", F.lit(0))).alias("order")), ["order", "item_id"], name="place")
    n = settings.top_n
    learned = fit_production(replace(
        ctx, out=f"{ctx.out}/evaluation", inter=train,
        priors=I.item_priors(train.select("user_id", "item_idx", "score"), key="item_idx"),
    ))
    recs = T.recommend_top_n(learned.users, learned.items, train.select("user_idx", "item_idx"), n)
    named = recs.join(ctx.users.select(F.col("idx").alias("user_idx"), F.col("id").alias("user_id")), "user_idx").join(
        ctx.items.select(F.col("idx").alias("item_idx"), F.col("id").alias("item_id")), "item_idx"
    )
    ranks = {
        "popularity": Q.ranks_in_order(wanted, popular.select("item_id", "place"), taken),
        "cooccurrence": Q.cooccurrence_ranks(wanted, taken, I.item_cooccurrence(train), names, n),
        "embedding": named.select("user_id", "item_id", "rank"),
    }
    found = {name: Q.ranking_quality(wanted, table, n).first() for name, table in ranks.items()}
    rows = [(metric, found["popularity"]["users"], *[row[metric] for row in found.values()]) for metric in ("recall", "ndcg")]
    return spark.createDataFrame(rows, "metric string, users long, popularity double, cooccurrence double, embedding double")
