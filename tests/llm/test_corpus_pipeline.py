"""Every stage of the corpus pipeline on the odd corpus, with columns whose names the stages
use themselves, and repeated rows in the line rules."""

import random
from collections import Counter

import pytest
from corpora import SCHEMA, corpus, covered_words, invented_words, similarity_classes, words_of
from pyspark.sql import functions as F

import corpus_pipeline
from engagement.llm import line_frequency

CLASHING = ["_id", "_key", "_copy", "row", "key", "size", "text_key", "host", "lines", "passages"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(8)
    good = [(900 + k, " ".join(invented_words(rng, 80)).capitalize() + ".", "en", "s1", None) for k in range(60)]
    junk = [(2000 + k, "$$$ " * 30 + "| > CLICK " * rng.randint(5, 30), "en", "s2", None) for k in range(60)]
    frame = spark.createDataFrame(corpus() + good + junk, SCHEMA)
    for name in CLASHING:
        frame = frame.withColumn(name, F.lit(1))
    frame.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], 1, 0) for r in good] + [(r[0], 0, 0) for r in junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def pairs(frame):
    return Counter((r.doc_id, r.text) for r in frame.collect())


def test_the_classifier_drops_junk_and_keeps_the_rest(spark, docs, folder):
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not ids & set(range(2000, 2060)) and len(ids & set(range(900, 960))) >= 58


def test_one_document_of_each_class_stays(spark, docs, folder):
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = sorted({(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None}, key=str)
    got = pairs(kept.where("doc_id IS NOT NULL"))
    assert max(got.values()) == 1
    # Classes by brute force over documents; each has one survivor, of its least id.
    classes = similarity_classes([(k, text) for k, (_, text) in enumerate(rows)], 5, 80)
    members = {}
    for (doc_id, text), (size, low) in zip(rows, classes):
        members.setdefault(low, []).append((doc_id, text))
    for group in members.values():
        survivors = [m for m in group if m in got]
        assert len(survivors) == 1 and survivors[0][0] == min(i for i, _ in group)


def test_shared_passages_are_cut(spark, docs, folder):
    cut = corpus_pipeline.cut_shared_passages(spark, docs, folder)
    assert cut.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = Counter()
    for (doc_id, text), hit in zip(rows, covered_words([t for _, t in rows], 35)):
        left = b" ".join(w for w, h in zip(words_of(text), hit) if not h).decode()
        if left or not any(hit):
            want[doc_id, left if any(hit) else text] += 1
    assert pairs(cut) == want


def test_mixing_repeats_whole_documents(spark, docs, folder):
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert set(pairs(mixed)) <= set(pairs(docs))
    words, taken = (sum(len(words_of(r.text)) for r in frame.collect()) for frame in (docs, mixed))
    assert 1.9 * words < taken < 2.1 * words


def test_the_whole_pipeline_packs_what_is_kept(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert ids and not ids & set(range(2000, 2060))
    filled = Counter()
    for r in packed:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096


def test_repeated_rows_do_not_count_twice_in_the_line_rules(spark, tmp_path):
    rng = random.Random(3)
    shared = "this line stands on every page of the site"
    rows = [(k, f"{shared}\n{' '.join(invented_words(rng, 60))}\n{shared}", "en", "host", None) for k in range(40)]
    spark.createDataFrame([*rows, rows[7], rows[7]], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = line_frequency.judge_documents(spark, str(tmp_path)).collect()
    assert len(got) == 42 and {(r.words_removed, r.kept) for r in got} == {(18, True)}


def test_verdicts_equal_plain_line_counts(spark, docs, folder):
    """``kept`` against counts in plain Python, with limits that this small corpus reaches."""
    got = line_frequency.removed_lines(docs, min_documents=3, min_share=0.02)
    rows = {(r.doc_id, r.text, r.source) for r in docs.collect()}
    texts, holders = Counter(), {}
    for text, source in {(t, s) for _, t, s in rows}:
        texts[source] += 1
        for line in {" ".join(x.lower().split()) for x in (text or "").split("\n")} - {""}:
            holders.setdefault((source, line), set()).add(text)
    frequent = {k for k, held in holders.items() if len(held) > 3 and len(held) > 0.02 * texts[k[0]]}
    want = Counter()
    for doc_id, text, source in rows:
        words = sum(len(x.split()) for x in (text or "").split("\n") if (source, " ".join(x.lower().split())) in frequent)
        if words:
            want[doc_id, source, words] += 1
    assert want and Counter((r.doc_id, r.host, r.words_removed) for r in got.collect()) == want
