"""Small hand-made inputs with results worked out by hand, one per rule that defines a result."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagement.functions.histogram import equal_width_histogram
from engagement.operators import histories as H
from engagement.operators import interactions as I
from engagement.plans.churn_model_jobs import split_metrics
from engagement.plans.churn_sequences import prepared_gaps, split_members, training_sequences
from engagement.settings import ChurnSettings


def day(d, hour=0):
    return datetime(2024, 1, d, hour)


@pytest.fixture(scope="module")
def churn_case(spark):
    rows = [
        ("membership", 1, "A", day(1), "new membership"), ("visit", 1, "A", day(2), "wash"),
        ("notice", 1, "A", day(5), "terminated"),
        ("membership", 2, "B", day(1), "new membership"), ("visit", 2, "B", day(5), "wash"),
        ("visit", 3, "B", day(6), "wash"), ("membership", 3, "B", day(8), "renewed membership"),
        ("visit", 4, "B", day(9), "wash"), ("visit", 5, "B", day(10), "wash"),
        ("membership", 4, "C", day(1), "new membership"), ("visit", 6, "C", day(2), "wash"),
        ("notice", 2, "C", day(12), "expired"),
        ("membership", 5, "D", day(1), "new membership"), ("notice", 3, "D", day(3), "terminated"),
        ("visit", 7, "D", day(3, 12), "wash"),
        ("visit", 8, "E", day(4), "wash"), ("notice", 4, "E", day(4), "terminated"),
        # A copy of a line counts once.
        ("visit", 8, "E", day(4), "wash"),
    ]
    return spark.createDataFrame(rows, "source string, line_no long, membership_id string, ts timestamp_ntz, event_type string")


def test_churn_preparation_worked_case(spark, churn_case):
    settings = ChurnSettings(days_out=2, min_events=2, max_len=3)
    prepared = prepared_gaps(churn_case, settings)
    gap_range = H.fit_gap_range(prepared)
    lo, hi = gap_range.first()
    assert (lo, hi) == (0.0, 4 * 86400.0)
    got = {r["membership_id"]: (list(r["event_codes"]), list(r["gaps"]), r["label"])
           for r in training_sequences(prepared, gap_range, settings).collect()}
    assert got == {
        "A": ([0, 1, 4], [0.0, 0.0, 0.25], 1),
        "B": ([4, 3, 4], [0.25, 0.5, 0.25], 0),
        "D": ([1, 6, 4], [0.0, 0.5, 0.125], 0),
    }


def test_status_and_cutoff(spark, churn_case):
    status = {r["membership_id"]: r["status"] for r in H.member_status(churn_case).collect()}
    assert status == {"A": "terminated", "B": "active", "C": "expired", "D": "active", "E": "terminated"}
    n = {r["membership_id"]: r["n_events"] for r in H.member_status(churn_case).collect()}
    assert n["E"] == 2
    cut = H.observation_cutoff(churn_case, 2).first()
    assert (cut["last_ts"], cut["cutoff"]) == (day(12), day(10))


def test_positions_survive_small_buckets(spark, churn_case):
    """Bucketing a member's history into many small pieces gives the same positions and gaps."""
    a = H.annotate_histories(churn_case, 3600).select("source", "line_no", "pos", "prev_ts")
    b = H.annotate_histories(churn_case, 10 * 86400).select("source", "line_no", "pos", "prev_ts")
    assert sorted(a.collect()) == sorted(b.collect())


def test_members_with_many_events_are_ordered_like_others(spark, churn_case):
    """Members of three events and more go through time buckets here, in pieces of one day."""
    cutoff = H.observation_cutoff(churn_case, 2)
    whole = H.annotate_histories(churn_case, cutoff=cutoff)
    cut = H.annotate_histories(churn_case, 86400, cutoff, heavy_rows=3)
    place = ["source", "line_no"]
    expected = [r.asDict() for r in whole.orderBy(place).collect()]
    assert len(expected) == 17
    assert [r.asDict() for r in cut.orderBy(place).collect()] == expected


def test_histories_are_ordered_in_one_shuffle(spark, churn_case):
    """The event log is not shuffled again for what only links time buckets."""
    plan = H.annotate_histories(churn_case)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1 and "Join" not in plan


def test_split_measures_read_the_scores_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(x):
        seen.add(1)
        return x

    rows = [("train", 1, 0.9), ("train", 0, 0.2), ("test", 1, 0.3), ("test", 0, 0.6)]
    scored = spark.createDataFrame(rows, "split string, label int, x double").withColumn("probability", score("x"))
    got = {r["split"]: (r["n"], r["accuracy"], r["auc"]) for r in split_metrics(scored).collect()}
    assert got == {"train": (2, 1.0, 1.0), "test": (2, 0.0, 0.0)}
    assert seen.value == len(rows)


def test_interactions_worked_case(spark):
    rows = [("u2", "b", 4.0, 0), ("u1", "a", 5.0, 1), ("u3", "c", 1.0, 2), ("u1", "b", 2.0, 3),
            ("u2", "c", 3.0, 4), ("u1", "a", 1.0, 5)]
    inter = spark.createDataFrame(rows, "user_id string, item_id string, score double, ord long")
    kept = I.filter_interactions(inter, 2, 2)
    assert sorted(r["ord"] for r in kept.collect()) == [0, 1, 3, 5]
    users = {r["id"]: r["idx"] for r in I.index_entities(kept, "user_id").collect()}
    items = {r["id"]: r["idx"] for r in I.index_entities(kept, "item_id").collect()}
    assert users == {"u2": 0, "u1": 1} and items == {"b": 0, "a": 1}
    split = {r["ord"]: r["split"] for r in I.per_user_split(kept, 0.3).collect()}
    assert split == {0: "val", 1: "val", 3: "train", 5: "train"}
    priors = {r["item_id"]: r["prior"] for r in I.item_priors(kept).collect()}
    assert priors == {"a": 3.0, "b": 3.0}


def test_validation_sizes_round_half_even(spark):
    rows = [(f"u{n}", "x", 1.0, n * 100 + i) for n in (1, 2, 5, 15, 35) for i in range(n)]
    inter = spark.createDataFrame(rows, "user_id string, item_id string, score double, ord long")
    val = I.per_user_split(inter, 0.3).filter("split = 'val'").groupBy("user_id").count().collect()
    assert {r["user_id"]: r["count"] for r in val} == {"u1": 1, "u2": 1, "u5": 2, "u15": 4, "u35": 10}


def test_unseen_item_draw_formula(spark):
    df = spark.createDataFrame([(r,) for r in (0, 1, 2)], "r long").withColumn("known", F.array(F.lit(0), F.lit(2), F.lit(3)))
    item = F.col("r") + F.size(F.filter("known", lambda x, i: x - i <= F.col("r")))
    assert [x[0] for x in df.select(item).orderBy("r").collect()] == [1, 4, 5]


def test_histogram_equals_numpy(spark):
    values = [1, 2, 2, 3, 3, 3, 4, 5, 2.2, 4.6]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = sorted((r["bin"], r["n"]) for r in equal_width_histogram(df, "v").collect())
    counts, _ = np.histogram(values, bins=10)
    assert [n for _, n in got] == counts.tolist()


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert [(r["bin"], r["lo"], r["hi"], r["n"]) for r in equal_width_histogram(df, "v").collect()] == [(0, 2.0, 2.0, 2)]
    assert equal_width_histogram(df.filter("v > 5"), "v").count() == 0


def test_split_has_exact_test_size(spark):
    members = spark.createDataFrame([(f"m{i:03d}",) for i in range(37)], "membership_id string")
    s = split_members(members, 0.2, 42)
    assert s.filter("split = 'test'").count() == math.ceil(0.2 * 37)
    again = split_members(members, 0.2, 42)
    assert sorted(s.collect()) == sorted(again.collect())
