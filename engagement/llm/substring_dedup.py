"""Removing passages that occur more than once, anywhere in the corpus.

A window of consecutive words is repeated when its words also start elsewhere. First every
task puts the anchors of its windows into a count-min sketch: the least hash of eight words in
each window, which equal windows share, so that the merged counts never fall short of a
window's. Then only windows whose anchor may be repeated are grouped exactly. None is lost; a
sketch that is too small only lets more windows through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagement.functions.shipping import ship_package
from engagement.functions.storage import brief_shuffles, cut_lineage
from engagement.llm.bit_sets import counted_twice, has_bit, pack_counts
from engagement.llm.text_pass import release_memory, text_pass, utf8
from engagement.llm.word_hashes import hash_runs, hash_words, starts_inside, text_blocks

WINDOW = 35
ANCHOR = 8
#: Cells of each of the sketch's two rows. Tasks hold one bit for each cell.
SKETCH_CELLS = 1 << 26
#: Bytes of text that a task hashes at once, for the sketch and for the windows.
_SKETCH_BLOCK = 2_000_000
_BLOCK = 4_000_000
_SECOND = 0xD6E8FEB86659FD93


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """Minimum or maximum of the ``size`` values from each place on, as far as they go."""
    out, covered = values, 1
    while covered < size:
        step = min(covered, size - covered)
        grown = out.copy()
        grown[:-step] = best(out[:-step], out[step:])
        out, covered = grown, covered + step
    return out


def _anchors(words: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place: the hash of the anchor's words that start there, the least such hash in
    the window that starts there, and whether that window stays inside its text."""
    grams = hash_runs(words, ANCHOR)
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(_SECOND)
    grams[~starts_inside(lengths, ANCHOR)] = np.iinfo(np.uint64).max
    inside = starts_inside(lengths, window)
    return grams, _sliding(grams, window - ANCHOR + 1, np.minimum), inside


def _cells(anchors: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors' cells in both rows of the sketch."""
    first = (anchors >> np.uint64(8)) % np.uint64(cells)
    second = (anchors * np.uint64(_SECOND) >> np.uint64(24)) % np.uint64(cells) + np.uint64(cells)
    return first.astype(np.int64), second.astype(np.int64)


def repeated_cells(docs: DataFrame, window: int, cells: int) -> np.ndarray:
    """The sketch of all texts, cut down to one bit for each cell: counted at least twice."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, texts in text_blocks(utf8(batch["text"]), _SKETCH_BLOCK):
                words, lengths = hash_words([t.split() for t in texts])
                if not len(words):
                    continue
                grams, least, inside = _anchors(words, lengths, window)
                # A place is an anchor if its hash is the least of some window that covers it.
                span = window - ANCHOR + 1
                reach = _sliding(np.where(inside, least, 0)[::-1], span, np.maximum)[::-1]
                anchors = grams[reach == grams]
                yield pack_counts(np.concatenate(_cells(anchors, cells)))

    return counted_twice(text_pass(docs.select("text"), sketch, "slice long, offsets binary"), 2 * cells)


def repeated_passages(docs: DataFrame, window: int = WINDOW, cells: int = SKETCH_CELLS) -> DataFrame:
    """``doc_id, text_key, passages``: where repeated windows start in each text that has any,
    as runs of ``start, n`` (n windows from word ``start`` on).

    Windows that a task finds twice among its own texts are settled there. It passes on one
    row for each of them, whatever their number, and one for each window it saw once; so a
    passage in a third of all documents does not gather in one task. Windows are compared by
    96 bits of hash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, cells))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for batch in batches:
            ids, keys = batch["doc_id"].to_numpy(dtype=object), batch["text_key"].to_numpy()
            for first, texts in text_blocks(utf8(batch["text"]), _BLOCK):
                words, lengths = hash_words([t.split() for t in texts])
                if not len(words):
                    continue
                _, least, inside = _anchors(words, lengths, window)
                at = np.flatnonzero(inside)
                one, two = _cells(least[at], cells)
                at = at[has_bit(bits, one) & has_bit(bits, two)]
                if not len(at):
                    continue
                full = hash_runs(words, window)[at].view(np.int64)
                check = (hash_runs(words, window, _SECOND)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                _, place, of, n = np.unique(full, return_index=True, return_inverse=True, return_counts=True)
                once = n[of] == 1
                text = np.repeat(np.arange(len(texts)), lengths)
                start = at - np.repeat(np.cumsum(lengths) - lengths, lengths)[at]
                settled = at[~once]
                new = np.ones(len(settled), dtype=bool)
                new[1:] = (np.diff(settled) > 1) | (np.diff(text[settled]) > 0)
                head = np.flatnonzero(new)
                run = np.diff(np.append(head, len(settled)))
                twice = place[n > 1]
                owner = np.concatenate([text[at[once]], text[settled[head]]]) + first
                none = np.full(len(twice), None)
                yield pd.DataFrame({
                    "window": np.concatenate([full[once], full[~once][head] ^ keys[text[settled[head]] + first], full[twice]]),
                    "check": np.concatenate([check[once], np.zeros(len(head), np.int32), check[twice]]),
                    "seen": np.concatenate([np.ones(once.sum(), np.int8), np.full(len(head) + len(twice), 2, np.int8)]),
                    "doc_id": pd.array(np.concatenate([ids[owner], none]), dtype="Int64"),
                    "text_key": pd.array(np.concatenate([keys[owner].astype(object), none]), dtype="Int64"),
                    "start": np.concatenate([start[once], start[~once][head], np.zeros(len(twice), np.int64)]).astype(np.int32),
                    "n": np.concatenate([np.ones(once.sum(), np.int64), run, np.zeros(len(twice), np.int64)]).astype(np.int32),
                })

    found = text_pass(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), candidates,
        "window long, check int, seen byte, doc_id long, text_key long, start int, n int",
    )
    everywhere = F.sum("seen").over(Window.partitionBy("window", "check"))
    return (
        found.withColumn("_everywhere", everywhere)
        .where((F.col("_everywhere") > 1) & F.col("text_key").isNotNull())
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start", "n")).alias("passages"))
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, cells: int = SKETCH_CELLS) -> DataFrame:
    """``docs`` with ``n_words, n_removed, kept_text``: every word that a repeated window
    covers is removed, the first copy's too. Kept words are joined by one space; a null text
    keeps the empty text. ``doc_id`` must be a whole number. Existing columns of the new names
    are replaced."""
    with brief_shuffles(docs.sparkSession):
        passages = cut_lineage(repeated_passages(docs, window, cells))
    # The caller's columns stand in one struct during the join, so that no name can clash.
    rows = docs.drop("n_words", "n_removed", "kept_text").select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, runs in batches:
            sizes, removed, kept = [], [], []
            for text, start, run in zip(utf8(texts), starts, runs):
                words = text.split()
                sizes.append(len(words))
                if start is not None:
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, np.asarray(start) + run + window - 1, -1)
                    keep = np.cumsum(edge[:-1]) == 0
                    words = [w for w, k in zip(words, keep) if k]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"n_words": sizes, "n_removed": removed, "kept_text": kept})
        release_memory()

    parts = cut(F.col("row.text"), F.col("passages.start"), F.col("passages.n"))
    return rows.join(passages, same, "left").select("row", parts.alias("cut")).select("row.*", "cut.*")


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages of 35 words and more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
