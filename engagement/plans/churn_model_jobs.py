"""Churn model jobs: train on the prepared sequences, evaluate on the held-out fifth,
save the model with its gap range, and score members and client requests.

A model bundle is a folder with ``model`` (MLlib), ``gap_range`` and ``settings``; scoring
jobs load it once and apply it as a narrow projection, batch or stream alike.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.functions.storage import new_run_dir, stored_table
from engagement.operators import churn_model as CM
from engagement.operators import histories as H
from engagement.operators import metrics as E
from engagement.plans.churn_sequences import build_training_set, split_members
from engagement.plans.member_history import DEFAULTS, typed_events
from engagement.settings import ChurnSettings
from engagement.sources.tables import read_table


@dataclass
class Bundle:
    path: str
    sequences: DataFrame  # membership_id, event_codes, gaps, label, split
    model: object
    gap_range: DataFrame


def _registry_key(folder: str, settings: ChurnSettings) -> str:
    digest = hashlib.sha1(f"{folder.rstrip('/')}|{settings!r}".encode()).hexdigest()[:20]
    return f"spark.engagement.churnBundle.{digest}"


def train_bundle(
    spark: SparkSession, folder: str, settings: ChurnSettings = DEFAULTS, typed: DataFrame | None = None
) -> Bundle:
    """Prepare, split (seeded, exact test size), fit on the training part and save.

    The saved bundle is registered in the session under the exports' folder and the
    settings, so later scoring jobs of the session load it instead of training again."""
    out = new_run_dir(spark, "churn_model")
    sequences, _ = build_training_set(spark, folder, settings, f"{out}/prepared", typed)
    split = split_members(sequences.select("membership_id"), settings.test_size, settings.seed)
    sequences.join(split, "membership_id").write.parquet(f"{out}/split_sequences")
    seqs = spark.read.parquet(f"{out}/split_sequences")
    model = CM.train_classifier(seqs.filter(F.col("split") == "train"), settings)
    gap_range = spark.read.parquet(f"{out}/prepared/gap_range")
    CM.save_model(model, gap_range, settings, f"{out}/bundle")
    spark.conf.set(_registry_key(folder, settings), f"{out}/bundle")
    return Bundle(f"{out}/bundle", seqs, model, gap_range)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """A saved bundle with the split sequences it was trained and evaluated on."""
    model, gap_range, _ = CM.load_model(spark, path)
    seqs = spark.read.parquet(path.rsplit("/", 1)[0] + "/split_sequences")
    return Bundle(path, seqs, model, gap_range)


def saved_bundle(
    spark: SparkSession, folder: str, settings: ChurnSettings = DEFAULTS, typed: DataFrame | None = None
) -> Bundle:
    """The bundle last trained in this session on the exports in ``folder`` with
    ``settings``; trained and saved now when there is none, from ``typed`` events if given."""
    path = spark.conf.get(_registry_key(folder, settings), None)
    return load_bundle(spark, path) if path else train_bundle(spark, folder, settings, typed)


def split_metrics(scored: DataFrame) -> DataFrame:
    """Per split: rows, log loss, accuracy and ROC AUC. Every measure reads the scores again, so
    they are kept first; features are built and scored once."""
    scored = stored_table(scored.select("split", "label", "probability"))
    parts = []
    for name in ("train", "test"):
        s = scored.filter(F.col("split") == name)
        la = E.loss_and_accuracy(s)
        auc = E.roc_auc(s)
        parts.append(la.crossJoin(auc).select(F.lit(name).alias("split"), "n", "log_loss", "accuracy", "auc"))
    return parts[0].unionByName(parts[1])


def churn_model_training(spark: SparkSession, folder: str) -> DataFrame:
    b = train_bundle(spark, folder)
    scored = CM.probability_of_churn(b.model, b.sequences, DEFAULTS.max_len)
    return split_metrics(scored).withColumn("model_path", F.lit(b.path))


def train_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    b = train_bundle(spark, folder)
    return split_metrics(CM.probability_of_churn(b.model, b.sequences, DEFAULTS.max_len))


def sequence_features(spark: SparkSession, folder: str) -> DataFrame:
    sequences, _ = build_training_set(spark, folder)
    return CM.sequence_features(sequences, DEFAULTS.max_len).select("membership_id", "label", "features")


def score_churn_sequences(spark: SparkSession, folder: str) -> DataFrame:
    b = saved_bundle(spark, folder)
    return CM.probability_of_churn(b.model, b.sequences, DEFAULTS.max_len).select(
        "membership_id", "label", "probability"
    )


def persist_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and score with the model in memory, reload the saved bundle in a new session and
    score again; the settings read back must be unchanged."""
    b = train_bundle(spark, folder)
    before = CM.probability_of_churn(b.model, b.sequences, DEFAULTS.max_len).select(
        "membership_id", F.col("probability").alias("before")
    )
    other = spark.newSession()
    model, gap_range, meta = CM.load_model(other, b.path)
    saved = b.gap_range.first()
    loaded = gap_range.first()
    if (saved["lo"], saved["hi"]) != (loaded["lo"], loaded["hi"]) or meta["max_len"] != DEFAULTS.max_len:
        raise RuntimeError("the saved gap range or settings did not read back unchanged")
    if meta["event_codes"] != CM.EVENT_CODES:
        raise RuntimeError("the saved event vocabulary did not read back unchanged")
    seqs = other.read.parquet(b.path.rsplit("/", 1)[0] + "/split_sequences")
    after = CM.probability_of_churn(model, seqs, meta["max_len"]).select(
        "membership_id", F.col("probability").alias("after")
    )
    return before.join(after, "membership_id")


def event_importance(spark: SparkSession, folder: str) -> DataFrame:
    b = saved_bundle(spark, folder)
    rows = CM.event_importance(b.model, DEFAULTS.max_len)
    return spark.createDataFrame(rows, "event_type string, importance double").orderBy("importance")


def learning_curves(spark: SparkSession, folder: str, iterations=(1, 2, 4, 8, 16, 32, 64)) -> DataFrame:
    """Loss, accuracy and AUC on both splits after growing iteration budgets."""
    b = saved_bundle(spark, folder)
    out = None
    for it in iterations:
        model = CM.train_classifier(b.sequences.filter(F.col("split") == "train"), DEFAULTS, max_iter=it)
        m = split_metrics(CM.probability_of_churn(model, b.sequences, DEFAULTS.max_len)).select(
            F.lit(it).alias("iteration"), "split", F.col("log_loss").alias("loss"), "accuracy", "auc"
        )
        out = m if out is None else out.unionByName(m)
    return out


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: the earliest copy (retries repeat id and events)."""
    return requests.groupBy("request_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.min_by("events", "received_at").alias("events"),
    )


def churn_request_scoring(spark: SparkSession, folder: str, bundle_path: str | None = None) -> DataFrame:
    """Score each distinct request's events as sent with a saved bundle (trained from the
    membership exports in ``folder`` when no bundle is given)."""
    path = bundle_path or saved_bundle(spark, folder).path
    model, gap_range, meta = CM.load_model(spark, path)
    reqs = distinct_requests(read_table(spark, folder, "score_requests"))
    scored = CM.score_requests(model, reqs, gap_range, meta["max_len"])
    return scored.select("request_id", "status", "n_events", "probability")


def score_active_members(spark: SparkSession, folder: str, bundle_path: str | None = None) -> DataFrame:
    """Score every member whose last event is not a churn event on the last ``max_len``
    events of the full history (no censoring), with the saved gap range; writes the table. The
    exports are parsed once, also when a model is trained first."""
    typed = typed_events(spark, folder)
    path = bundle_path or saved_bundle(spark, folder, typed=typed).path
    model, gap_range, meta = CM.load_model(spark, path)
    ann = H.annotate_histories(typed.where("reason IS NULL").drop("reason"), DEFAULTS.bucket_seconds)
    active = ann.filter(F.col("status") == "active").withColumn(
        "gap_s", H.gap_seconds(F.col("ts"), F.col("prev_ts"))
    )
    scaled = H.scale_gaps(active, gap_range)
    seqs = H.tail_sequences(scaled, "n_events", "scaled", meta["max_len"], ["membership_id", "n_events"])
    scores = CM.probability_of_churn(model, seqs, meta["max_len"]).select("membership_id", "n_events", "probability")
    out = new_run_dir(spark, "active_member_scores")
    scores.write.parquet(out)
    return spark.read.parquet(out)
