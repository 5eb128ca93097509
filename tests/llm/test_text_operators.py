"""Operators on whole texts against brute force, exact round trips and held-out accuracy."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from corpora import SCHEMA, corpus, covered_words, invented_words, similarity_classes, words_of
from tokenizers import Tokenizer

from engagement.llm import (
    bit_sets,
    components,
    compression_quality,
    language_id,
    line_frequency,
    ngram_join,
    packing,
    piecewise_hash,
    substring_dedup,
    suffix_tree,
    tokens,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus(), SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_repeated_passages_are_removed_exactly(spark, folder):
    want = Counter()
    rows = corpus()
    for (doc_id, text, *_), hit in zip(rows, covered_words([r[1] for r in rows], 35)):
        kept = b" ".join(w for w, h in zip(words_of(text), hit) if not h)
        want[doc_id, len(hit), sum(hit), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, substring_dedup.deduplicate_passages(spark, folder).collect())) == want


def test_a_sketch_that_is_too_small_loses_no_passage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    small, large = (
        Counter(map(tuple, substring_dedup.remove_repeated_passages(docs, cells=c).select("doc_id", "n_removed").collect()))
        for c in (1 << 17, 1 << 24)
    )
    assert small == large


def test_classes_of_near_copies_match_all_pairs(spark):
    rows = [r[:2] for r in corpus(seed=4) if r[0] is not None and len(r[1] or "") < 5000]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for n, percent in ((4, 85), (2, 50)):
        want = Counter((i, *c) for (i, _), c in zip(rows, similarity_classes(rows, n, percent)))
        assert Counter(map(tuple, ngram_join.near_duplicates(docs, n, percent).select("doc_id", "size", "component_id").collect())) == want


def test_families_and_partners_beyond_one_block_keep_all_links(spark, monkeypatch):
    """Edited copies of a few texts, so many that each family fills several blocks."""
    monkeypatch.setattr(ngram_join, "FAMILY_BLOCK", 4)
    rng, rows = random.Random(2), []
    for family in range(4):
        base = invented_words(rng, 60)
        for k in range(30):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(60)] = f"edit{rng.randrange(9)}"
            rows.append((family * 100 + k, " ".join(words)))
    for percent in (60, 85):
        want = Counter((i, *c) for (i, _), c in zip(rows, similarity_classes(rows, 3, percent)))
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        assert Counter(map(tuple, ngram_join.near_duplicates(docs, 3, percent).select("doc_id", "size", "component_id").collect())) == want


def test_frequent_ngrams_stand_out_at_any_size(spark):
    """Made-up counts: two cells that stand out among ever more counts, in parts."""
    for rounds in (1, 30):
        parts = [bit_sets.pack_times(np.concatenate([np.arange(5000) * 13, np.full(900, 77), np.full(900, 70_000)])) for _ in range(rounds)]
        packed = spark.createDataFrame(pd.concat(parts), "slice long, offsets binary, times binary")
        repeated, frequent = bit_sets.repeated_and_frequent(packed, 1 << 17, 1 << 17, 64)
        places = np.arange(1 << 17)
        assert list(np.flatnonzero(bit_sets.has_bit(frequent, places))) == [77, 70_000]
        assert bit_sets.has_bit(repeated, places).sum() == (2 if rounds == 1 else 5001 + (77 % 13 > 0))


def test_unique_ngrams_do_not_fill_the_sketch(spark):
    """Three different things in every cell, each counted once, and one that a second part repeats."""
    cells = np.tile(np.arange(1 << 16), 3)
    parts = [bit_sets.pack_times(cells, np.repeat([1, 2, 3], 1 << 16)), bit_sets.pack_times(np.array([500, 501]), np.array([2, 9]))]
    packed = spark.createDataFrame(pd.concat(parts), "slice long, offsets binary, times binary")
    repeated, _ = bit_sets.repeated_and_frequent(packed, 1 << 16, 1 << 16, 64)
    assert list(np.flatnonzero(bit_sets.has_bit(repeated, np.arange(1 << 16)))) == [500]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 21)} | {k: 100 for k in range(101, 130)}


def test_token_ids_equal_the_tokenizer_s():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    own = tokens.WordTokenizer(tokens.tokenizer_definition())
    for text in [r[1] or "" for r in corpus()] + ["It's THE <|endoftext|> end", "İstanbul ΑΣ Σ é ﬁ ẞ", "don't 12 a.b,c!? K'S"]:
        assert own(text.encode()) == np.array(whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_packing_fills_gapless_sequences_with_every_piece(spark, folder):
    rows = packing.pack_documents(spark, folder).collect()
    docs, sequences = Counter(r.doc_id for r in rows if r.piece == 0), defaultdict(list)
    assert docs == Counter(r[0] for r in corpus())
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= packing.CAPACITY


@pytest.mark.parametrize("seed", range(5))
def test_plans_use_few_sequences(seed):
    rng = random.Random(seed)
    counts = Counter(min(4096, max(1, int(rng.lognormvariate(6.5, 1)))) for _ in range(20_000))
    plan = packing.plan_packing(dict(counts))
    used = Counter()
    for row in plan.itertuples():
        used[row.length] += row.to_rank - row.from_rank
    assert used == counts
    assert (plan["sequence"] + plan["to_rank"] - plan["from_rank"]).max() <= 1.01 * sum(n * c for n, c in counts.items()) / 4096 + 2


def test_fingerprints_follow_edits_and_not_strangers(spark, folder):
    rows = piecewise_hash.compare_fingerprints(spark, folder).collect()
    assert len(rows) == len(corpus()) and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    text = " ".join(invented_words(random.Random(1), 800))
    one, edited = piecewise_hash.fingerprint(text), piecewise_hash.fingerprint(text[:2000] + "inserted " + text[2000:])
    other = piecewise_hash.fingerprint(" ".join(invented_words(random.Random(2), 800)))
    pair = spark.createDataFrame([(one, edited, other)], "a string, b string, c string")
    near, far = pair.select(piecewise_hash.likeness(pair.a, pair.b), piecewise_hash.likeness(pair.a, pair.c)).first()
    assert near > 0.8 and far < 0.2


def test_word_counts_of_the_text_scorer_match_plain_counts(spark, folder):
    count, rows = Counter(), corpus()
    for doc_id, text, *_ in rows:
        if zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 != 2:
            count.update([*words_of((text or "").lower()), None])
    total = sum(count.values())
    want, got = Counter(), Counter()
    for doc_id, text, *_ in rows:
        own = [*words_of((text or "").lower()), None]
        want[doc_id, len(own), sum(w in count for w in own), round(sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in own), 2)] += 1
    for r in suffix_tree.score_documents(spark, folder).collect():
        assert r.train_tokens == total and r.score < 0
        got[r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 2)] += 1
    assert got == want


def test_counts_of_rare_words_enter_the_score(spark, folder, monkeypatch):
    whole = {(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)): r.score for r in suffix_tree.score_documents(spark, folder).collect()}
    monkeypatch.setattr(suffix_tree, "SHARED_WORDS", 20)
    for r in suffix_tree.score_documents(spark, folder).collect():
        assert r.score == pytest.approx(whole[r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)], rel=1e-6)
    monkeypatch.setattr(suffix_tree, "SHARED_WORDS", 1)
    words = spark.createDataFrame([(1, 20_000), (2, 30_000)], "key long, n long")
    assert list(suffix_tree.common_words(words)["key"]) == [2]


def test_long_texts_count_for_the_alphabet(spark):
    docs = spark.createDataFrame([(bytes(range(33, 97)).decode(),), ("\u0436" * 60_000,), (None,)], "text string")
    symbol_of, _ = suffix_tree.choose_alphabet(docs)
    assert all(symbol_of[b] != suffix_tree.OTHER for b in "\u0436".encode())


def test_the_tree_keeps_every_context_that_differs(spark):
    digit = [f"(1 + floor(id / {17**k}) % 17) * {64 ** (k + 1)}" for k in range(4)]
    counts = spark.range(17**4).selectExpr("false AS is_word", f"cast({' + '.join(digit)} + 1 + pmod(hash(id), 30) AS long) AS key", "50L AS n")
    tree = suffix_tree.grow_tree(counts, np.zeros(256, dtype=np.uint8), 0.0)
    assert (tree.states[:, 0] == 4).sum() > 80_000


def test_windows_are_told_apart_by_all_bits_of_their_hash(spark):
    # The hashes of "w12622 x y" and "w2005369 x y" have the same lower 40 bits.
    docs = spark.createDataFrame([(1, "w12622 x y a w2005369 x y b w12622 x y")], "doc_id long, text string")
    assert line_frequency.text_measures(docs).first().n_repeat_words == 6


def test_language_models_and_quality_hold_out_well(spark):
    rng = random.Random(5)
    stems = {"xx": ("ka", "lo", "mi"), "yy": ("ter", "un", "dra"), "zz": ("öl", "ße", "po")}
    rows = [(k, " ".join(invented_words(rng, 60, stems[lang])), lang) for k in range(300) for lang in [rng.choice([*stems])]]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 34 !!", None)], "doc_id long, text string, lang string")
    models = language_id.fit_languages(docs.where("doc_id < 200"))
    got = {r.doc_id: r for r in language_id.identify_language(docs, models).collect()}
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[200:]) >= 99
    labelled = docs.where("doc_id < 200").selectExpr("doc_id", "text", "cast(lang = 'xx' as int) as quality")
    scores = {r.doc_id: r.score for r in compression_quality.score_quality(docs, compression_quality.fit_quality(labelled)).collect()}
    assert sum((scores[i] > 0.5) == (lang == "xx") for i, _, lang in rows[200:]) >= 95
    assert 0 <= scores[900] <= 1


def test_a_language_of_one_text_is_learned(spark):
    rows = [(k, f"{chr(97 + k % 12) * 3} text", f"l{k % 12}") for k in range(36)] + [(99, " ", "blank")]
    models = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert models.languages == sorted(f"l{k}" for k in range(12))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for job in (
        substring_dedup.deduplicate_passages, ngram_join.join_documents, packing.pack_documents, piecewise_hash.compare_fingerprints,
        suffix_tree.score_documents, language_id.identify_documents, compression_quality.classify_documents,
    ):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
