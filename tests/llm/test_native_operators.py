"""Sharding, mixing and line rules against plain Python on small and odd rows."""

import random
import re
from collections import Counter, defaultdict

import pytest
from corpora import SCHEMA, corpus
from pyspark.sql import functions as F

from engagement.llm import line_frequency, mixing, sharding


def plain_jump(key, shards):
    at, following = -1, 0
    while following < shards:
        at = following
        key = (key * sharding.MULTIPLIER + 1) % 2**64
        following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus(), SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("shards", [1, 8, 100])
def test_jump_shard_walks_as_published(spark, shards):
    rng = random.Random(3)
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *(rng.randrange(-(2**63), 2**63) for _ in range(300))]
    rows = spark.createDataFrame([(k,) for k in keys], "k long").select("k", sharding.jump_shard(F.col("k"), shards).alias("s"))
    assert all(r.s == plain_jump(r.k % 2**64, shards) for r in rows.collect())


def test_shards_have_gapless_slots_and_only_move_into_the_new_one(spark, folder):
    rows = sharding.shard_documents(spark, folder).collect()
    assert len(rows) == len(corpus())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_targets_are_water_filled(spark):
    sizes = {"a": 100, "b": 10, None: 50, "c": 0}
    weights = {"a": 1.0, "b": 3.0, None: 2.0, "c": 5.0}
    frame = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.water_fill(frame, 1.5, 2.0).collect()}
    target, budget, free = dict.fromkeys(sizes, 0.0), 240.0, set(sizes)
    while True:  # clamp and share again until none is above its cap
        total = sum(weights[s] for s in free)
        target |= {s: budget * weights[s] / total for s in free}
        above = {s for s in free if target[s] > 2 * sizes[s]}
        if not above:
            break
        target |= {s: 2.0 * sizes[s] for s in above}
        budget -= sum(target[s] for s in above)
        free -= above
    assert got == pytest.approx(target)


def test_mix_comes_near_its_targets_and_repeats_itself(spark, folder):
    rows = mixing.mix_documents(spark, folder).collect()
    assert sorted(rows, key=str) == sorted(mixing.mix_documents(spark, folder).collect(), key=str)
    assert len(rows) == len(corpus()) and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken, largest = Counter(), Counter()
    for r in rows:
        taken[r.target, r.source_size] += r.taken
        largest[r.target, r.source_size] = max(largest[r.target, r.source_size], r["size"])
    assert all(abs(n - key[0]) <= largest[key] / 2 + 1 for key, n in taken.items())


def test_text_measures_match_plain_counts(spark, folder):
    want = Counter()
    for doc_id, text, *_ in corpus():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)] += 1
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = line_frequency.text_measures(spark.read.parquet(f"{folder}/documents.parquet"))
    assert Counter(map(tuple, measured.select(columns).collect())) == want


def test_frequent_lines_go_and_depleted_documents_are_rejected(spark):
    own = [f"own line number {k} with words" for k in range(60)]
    rows = [(k, f"{own[k]}\nBUY  now\n{own[(k * 7) % 60]}", "host") for k in range(30)] + [(99, "buy now\nBuy now", "host"), (98, None, "host")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    stripped = {r.doc_id: r.text for r in line_frequency.strip_frequent_lines(docs, min_documents=20, min_share=0.1).collect()}
    assert stripped[99] == "" and stripped[98] is None
    assert all("BUY" not in stripped[k] and own[k] in stripped[k] for k in range(30))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    for job in (sharding.shard_documents, mixing.mix_documents, line_frequency.judge_documents):
        assert job(spark, str(tmp_path)).count() == 0
