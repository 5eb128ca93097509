"""The churn training set: for each member who has not expired, did they churn, and what
were their last ``max_len`` event codes and scaled gaps?

Steps: validate the exports (rejected rows go to a quarantine table), order each member's
history, label by the last event, censor what would reveal the label, drop short
histories, take gaps, fit and save the gap range, scale, and keep the padded tail.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.functions.hashing import hash60
from engagement.functions.ranking import global_rank
from engagement.functions.storage import new_run_dir, stored_table
from engagement.operators import histories as H
from engagement.plans.member_history import DEFAULTS, MEMBER_EVENTS_SQL, parsed_events, typed_events
from engagement.settings import ChurnSettings
from engagement.sources.state import load_gap_range, save_gap_range


def prepared_gaps(events: DataFrame, settings: ChurnSettings) -> DataFrame:
    """Kept events of kept members with ``gap_s``, ``pos``, ``n_kept``, ``label``, ``code``."""
    cutoff = H.observation_cutoff(events, settings.days_out)
    annotated = H.annotate_histories(events, settings.bucket_seconds, cutoff=cutoff)
    kept = H.filter_short_histories(H.censor_histories(annotated), settings.min_events)
    return kept.withColumn("gap_s", H.gap_seconds(F.col("ts"), F.col("prev_ts")))


def training_sequences(prepared: DataFrame, gap_range: DataFrame, settings: ChurnSettings) -> DataFrame:
    scaled = H.scale_gaps(prepared, gap_range)
    return H.tail_sequences(scaled, "n_kept", "scaled", settings.max_len, ["membership_id", "label"]).select(
        "membership_id", "event_codes", "gaps", "label"
    )


def build_training_set(
    spark: SparkSession, folder: str, settings: ChurnSettings = DEFAULTS, out: str | None = None, typed: DataFrame | None = None
) -> tuple[DataFrame, str]:
    """Run the preparation and write its tables under ``out`` (a fresh folder by default):
    ``quarantine`` (rejected export rows with a reason), ``gap_range`` and ``sequences``.
    Returns the sequences read back and the folder. ``typed`` are the ``typed_events`` of the
    folder, if the caller has them."""
    out = out or new_run_dir(spark, "churn_training_set")
    typed = typed_events(spark, folder) if typed is None else typed
    typed.filter(F.col("reason").isNotNull()).dropDuplicates(["source", "line_no"]).write.parquet(
        f"{out}/quarantine"
    )
    events = typed.filter(F.col("reason").isNull()).drop("reason")
    # Reused by the range fit and by the sequences: materialise once.
    prepared = stored_table(
        prepared_gaps(events, settings).select(
            "membership_id", "label", "pos", "n_kept", "code", "gap_s"
        )
    )
    save_gap_range(H.fit_gap_range(prepared), f"{out}/gap_range")
    gap_range = load_gap_range(spark, f"{out}/gap_range")
    training_sequences(prepared, gap_range, settings).write.parquet(f"{out}/sequences")
    return spark.read.parquet(f"{out}/sequences"), out


def churn_training_set(spark: SparkSession, folder: str) -> DataFrame:
    sequences, _ = build_training_set(spark, folder)
    return sequences


CHURN_TRAINING_SET_SQL = MEMBER_EVENTS_SQL + """
, tails AS (
    SELECT membership_id, label,
           list(code ORDER BY pos) FILTER (WHERE pos >= n_kept - 50) AS codes,
           list(CASE WHEN r.hi = r.lo THEN gap_s - r.lo ELSE (gap_s - r.lo) / (r.hi - r.lo) END ORDER BY pos)
                FILTER (WHERE pos >= n_kept - 50) AS gaps
    FROM prepared_events, gap_range r GROUP BY membership_id, label
)
SELECT membership_id,
       list_concat(list_resize(CAST([] AS SMALLINT[]), 50 - len(codes), CAST(0 AS SMALLINT)), codes) AS event_codes,
       list_concat(list_resize(CAST([] AS DOUBLE[]), 50 - len(gaps), CAST(0 AS DOUBLE)), gaps) AS gaps,
       CAST(label AS INTEGER) AS label
FROM tails
"""


def gap_scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the gap range over prepared histories, save it, and read it back."""
    out = new_run_dir(spark, "gap_scaler_fit")
    prepared = prepared_gaps(parsed_events(spark, folder), DEFAULTS)
    save_gap_range(H.fit_gap_range(prepared), f"{out}/gap_range")
    return load_gap_range(spark, f"{out}/gap_range")


def persist_gap_scaler(spark: SparkSession, folder: str) -> DataFrame:
    return gap_scaler_fit(spark, folder)


GAP_SCALER_FIT_SQL = MEMBER_EVENTS_SQL + """
SELECT lo, hi FROM gap_range
"""


def scale_gaps(spark: SparkSession, folder: str) -> DataFrame:
    prepared = stored_table(
        prepared_gaps(parsed_events(spark, folder), DEFAULTS).select(
            "source", "line_no", "membership_id", "gap_s"
        )
    )
    scaled = H.scale_gaps(prepared, H.fit_gap_range(prepared))
    return scaled.select("source", "line_no", "membership_id", "scaled")


SCALE_GAPS_SQL = MEMBER_EVENTS_SQL + """
SELECT source, line_no, membership_id,
       CASE WHEN r.hi = r.lo THEN gap_s - r.lo ELSE (gap_s - r.lo) / (r.hi - r.lo) END AS scaled
FROM prepared_events, gap_range r
"""


def split_members(labelled: DataFrame, test_size: float, seed: int) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_size * n)`` members are 'test', chosen by a seeded
    hash of the id (unstratified), the rest 'train'."""
    n = labelled.count()
    n_test = math.ceil(test_size * n)
    ranked = global_rank(
        labelled.withColumn("_h", hash60(seed, "train_test_split", "membership_id")),
        ["_h", "membership_id"],
        name="_r",
    )
    return ranked.withColumn(
        "split", F.when(F.col("_r") < n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_r")


def churn_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepared_gaps(parsed_events(spark, folder), DEFAULTS)
    members = prepared.select("membership_id", "label").dropDuplicates(["membership_id"])
    return split_members(members, DEFAULTS.test_size, DEFAULTS.seed).select(
        "membership_id", "label", "split"
    )
