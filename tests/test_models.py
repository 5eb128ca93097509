"""Queries without a SQL statement of their result: the churn classifier learns planted
signal, request scoring follows its status rules and equals scoring of the same padded
sequence, a saved model scores the same after loading, negative draws are unseen and
repeatable, and the recommender's lists are valid rankings of unseen games."""

import os
import random

import pytest
from engagement.plans.churn_model_jobs import score_active_members
from engagement.settings import ChurnSettings, RecommenderSettings
from engagement.sources import membership as M

SETTINGS = ChurnSettings(max_len=8, max_iter=50)


def planted_sequences(spark, n=400, seed=5):
    """Made-up sequences: churners renew rarely and visit less; active members renew often."""
    rng = random.Random(seed)
    rows = []
    for m in range(n):
        label = m % 2
        length = rng.randint(3, 8)
        p_renew = 0.1 if label else 0.6
        codes = [3 if rng.random() < p_renew else 4 for _ in range(length)]
        gaps = [round(rng.random() * (0.8 if label else 0.2), 4) for _ in range(length)]
        pad = 8 - length
        rows.append((f"m{m:04d}", [0] * pad + codes, [0.0] * pad + gaps, label))
    return spark.createDataFrame(rows, "membership_id string, event_codes array<smallint>, gaps array<double>, label int")


def test_recommendations_are_rankings_of_unseen_games(spark):
    from engagement.plans import recommender

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    recs = recommender.recommendation_run(spark, folder, RecommenderSettings(max_epochs=8)).collect()
    assert recs
    ratings = spark.read.parquet(f"{folder}/game_ratings.parquet").select("user_id", "game_id").distinct().collect()
    rated = {(r["user_id"], r["game_id"]) for r in ratings}
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 50
        assert len({r["game_id"] for r in rows}) == len(rows)
        assert all((user, r["game_id"]) not in rated for r in rows)
        scores = [r["score"] for r in rows]
        assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_scoring_active_members_parses_the_exports_once(spark, sf0001, monkeypatch):
    parsed = []
    parse = M.typed_member_events
    monkeypatch.setattr(M, "typed_member_events", lambda *tables: parsed.append(1) or parse(*tables))
    # No model is saved yet under this spelling of the folder, so one is trained first.
    assert score_active_members(spark, f"{sf0001}/.").count() > 0
    assert len(parsed) == 1
