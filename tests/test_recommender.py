"""Saved recommenders, the quality of ranked lists, and training batches, on a small made-up
game store."""

import math
import random
from collections import Counter, defaultdict

import pytest
from engagement.plans import recommender as R
from engagement.settings import RecommenderSettings

SETTINGS = RecommenderSettings(min_item_rows=3, max_epochs=2, rank=4, top_n=5)
DAY = 86_400_000


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """25 users and 16 games; a fifth of the ratings falls into the last days."""
    path, rng = str(tmp_path_factory.mktemp("store")), random.Random(9)
    rows = []
    for line in range(420):
        game = min(int(rng.expovariate(0.25)), 15)
        rows.append((line, f"u{rng.randrange(25)}", f"g{game:02d}", rng.choice([1, 2, 3, 4, 5, None]), (320 if line % 5 else 365) * DAY + line))
    spark.createDataFrame(rows, "line_no long, user_id string, game_id string, rating int, timestamp_ms long").write.parquet(f"{path}/game_ratings.parquet")
    gamers = [(k, f"u{k}", 20 + k, "MF"[k % 2]) for k in range(25)]
    spark.createDataFrame(gamers, "line_no long, id string, age int, gender string").write.parquet(f"{path}/gamers.parquet")
    games = [(k, f"g{k:02d}", ["RPG", "FPS"][k % 2], ["Easy", "Hard"][k % 3 > 0], 0) for k in range(16)]
    spark.createDataFrame(games, "line_no long, id string, category string, difficulty string, created_at_ms long").write.parquet(f"{path}/games.parquet")
    return path, rows


def test_a_new_session_refreshes_without_training(spark, store, monkeypatch):
    path, rows = store
    first = sorted(map(tuple, R.recommendation_refresh(spark, path, SETTINGS).collect()))
    monkeypatch.setattr(R, "train_production", None)  # calling it would fail
    again = sorted(map(tuple, R.recommendation_refresh(spark.newSession(), path, SETTINGS).collect()))
    assert first and first == again
    old = [r for r in rows if r[4] < 335 * DAY]
    users = Counter(r[1] for r in old)
    games = Counter(r[2] for r in old if users[r[1]] >= 2)
    learned = {g for g, n in games.items() if n >= 3}
    rated = {(r[1], r[2]) for r in rows}
    by_user = defaultdict(list)
    for user, rank, game, score in first:
        by_user[user].append((rank, game, score))
    for user, listed in by_user.items():
        unseen = {g for g in learned if (user, g) not in rated}
        assert [r for r, _, _ in listed] == list(range(1, min(5, len(unseen)) + 1))
        assert {g for _, g, _ in listed} <= unseen
    with pytest.raises(TypeError):  # other settings have no model yet
        R.recommendation_refresh(spark, path, RecommenderSettings(min_item_rows=3, max_epochs=3, rank=4))


def plain_quality(rows, n):
    """Recall and NDCG of popularity and co-occurrence by plain loops."""
    users = Counter(r[1] for r in rows)
    rows = [r for r in rows if users[r[1]] >= 2]
    games = Counter(r[2] for r in rows)
    rows = [r for r in rows if games[r[2]] >= 3]
    by_user, train, val = defaultdict(list), {}, {}
    for r in rows:
        by_user[r[1]].append(r[2])
    for user, taken in by_user.items():
        k = max(1, round(0.3 * len(taken)))
        val[user], train[user] = set(taken[:k]), set(taken[k:])
    catalogue = sorted({r[2] for r in rows})
    popular = Counter(g for own in train.values() for g in own)
    together = Counter((a, b) for own in train.values() for a in own for b in own if a != b)
    out = {name: [] for name in ("popularity", "cooccurrence")}
    for user, own in train.items():
        truth = val[user] - own
        if not truth:
            continue
        scores = {"popularity": popular, "cooccurrence": {g: sum(together[h, g] for h in own) for g in catalogue}}
        for name, score in scores.items():
            listed = sorted((g for g in catalogue if g not in own), key=lambda g: (-score[g], g))[:n]
            gain = sum(1 / math.log2(k + 2) for k, g in enumerate(listed) if g in truth)
            best = sum(1 / math.log2(k + 2) for k in range(min(len(truth), n)))
            out[name].append((len(truth & set(listed)) / len(truth), gain / best))
    return {name: [len(x), *(sum(v) / len(x) for v in zip(*x))] for name, x in out.items()}


def test_quality_of_lists_equals_plain_loops(spark, store):
    path, rows = store
    got = {r.metric: r for r in R.recommender_evaluation(spark, path, SETTINGS).collect()}
    want = plain_quality(rows, 5)
    for name, (users, recall, ndcg) in want.items():
        assert got["recall"].users == got["ndcg"].users == users
        assert got["recall"][name] == pytest.approx(recall) and got["ndcg"][name] == pytest.approx(ndcg)
    assert 0 <= got["ndcg"].embedding <= 1 and 0 < got["recall"].embedding <= 1


def test_batches_carry_features_and_fair_draws(spark, store):
    path, rows = store
    settings = RecommenderSettings(min_item_rows=3, batch_size=64)
    got = R.training_batches(spark, path, settings).collect()
    batches = {r.batch for r in got}
    assert len(got) == 64 * len(batches) and Counter(r.negative for r in got) == {True: len(got) // 2, False: len(got) // 2}
    assert all(r.negative == (r.slot < 32) for r in got)
    for key, features, width in (("user_idx", "user_features", 3), ("item_idx", "item_features", 4)):
        seen = {(r[key], tuple(r[features])) for r in got}
        assert len(seen) == len({k for k, _ in seen}) and {len(f) for _, f in seen} == {width}
    # Positives follow the ratings: each game's share within four standard errors.
    positives = [r for r in got if not r.negative]
    games = Counter(r[2] for r in rows)
    order = {g: k for k, g in enumerate(dict.fromkeys(r[2] for r in rows if games[r[2]] >= 3))}
    total = sum(games[g] for g in order)
    for game, index in order.items():
        share, n = games[game] / total, len(positives)
        assert abs(sum(r.item_idx == index for r in positives) - n * share) <= 4 * math.sqrt(n * share * (1 - share)) + 1
