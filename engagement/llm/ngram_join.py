"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

N-grams are ordered from rare to common by a sketch of the whole corpus: unique ones, then
repeated ones, then those that stand out by their frequency. Two sets that are similar enough
share one of their first n-grams (their prefixes), so only sets that meet there are compared,
and only when their sizes, the place of the shared n-gram and the spread of the rest allow it.

Large families of near copies would meet in every prefix. Sets whose prefixes lead to the same
least set therefore form a family first; the join on prefixes then finds the pairs across
families. Both make groups of sets to compare. Only then are the n-grams of these sets sent to
their groups, without those that are unique, and the overlaps in a group are counted together
from one inverted list per n-gram. What leaves a task is one link for each set, not one for
each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.functions.storage import brief_shuffles, cut_lineage
from engagement.llm.bit_sets import collect_bits, has_bit, pack_times, repeated_and_frequent
from engagement.llm.components import connected_components
from engagement.llm.text_pass import release_memory, text_pass, utf8
from engagement.llm.word_hashes import hash_runs, hash_words, text_blocks

#: Cells of the sketch that tells unique n-grams, and bits of the set that picks documents.
SKETCH_CELLS = 1 << 28
FILTER_BITS = 1 << 26
#: N-grams above this many times the mean count are frequent; the set of them has 8 MB.
FREQUENT = 64
FREQUENT_BITS = 1 << 26
#: Sets of one family that are compared in one task; a larger family is cut into blocks, and
#: every pair of blocks is a task.
FAMILY_BLOCK = 1500
#: Parts of the hash range whose n-grams are counted for each set, to bound overlaps.
_PARTS = 128
_BLOCK = 2_000_000
_REPEATED = 1 << 61
#: N-grams of a group after which a worker gives its freed memory back.
_LARGE = 200_000


def _ngrams(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Distinct n-gram hashes of each lower-cased text. Fewer words than ``n`` are one n-gram
    as a whole; no words give none."""
    split = [t.lower().split() for t in texts]
    words, lengths = hash_words(split)
    runs = hash_runs(words, n)
    ends = np.cumsum(lengths)
    out = []
    for end, size in zip(ends, lengths):
        if size >= n:
            out.append(np.unique(runs[end - size : end - n + 1]))
        else:
            out.append(hash_runs(words[end - size : end], int(size), 2 * int(size) + 3)[:1] if size else runs[:0])
    return out


Ranks = tuple[np.ndarray, np.ndarray]


def ngram_ranks(docs: DataFrame, n: int) -> Ranks:
    """Two sets of sketch cells: those with an n-gram that occurs in two texts or more, and those
    with a frequent one. N-grams of cells outside the first are unique for certain. Eight more
    bits of hash tell n-grams of one cell apart, so that unique ones do not fill the sketch."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, texts in text_blocks(utf8(batch["text"]), _BLOCK):
                grams = np.concatenate(_ngrams(texts, n))
                yield pack_times(_cell(grams), (grams >> np.uint64(12)).astype(np.uint8))

    packed = text_pass(docs.select("text"), count, "slice long, offsets binary, times binary")
    return repeated_and_frequent(packed, SKETCH_CELLS, FREQUENT_BITS, FREQUENT)


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(20)).astype(np.int64) % SKETCH_CELLS


def _ordered(grams: np.ndarray, ranks: Ranks) -> np.ndarray:
    """N-grams as sorted longs: two bits of rank, then 61 bits of hash."""
    cells = _cell(grams)
    rank = has_bit(ranks[0], cells).astype(np.uint64)
    rank += rank * has_bit(ranks[1], cells % FREQUENT_BITS)
    return np.sort((rank << np.uint64(61)) | (grams >> np.uint64(3))).view(np.int64)


def _spread(ordered: np.ndarray) -> tuple[int, np.ndarray]:
    """How many n-grams fall into each part of the hash range, in units that fit a byte and
    rounded up."""
    counts = np.bincount(ordered & (_PARTS - 1), minlength=_PARTS)
    unit = max(1, -(-int(counts.max()) // 127))
    return unit, (-(-counts // unit)).astype(np.int8)


def _set_id(ordered: np.ndarray) -> int:
    """One value for equal sets."""
    values = ordered.view(np.uint64)
    mixed = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return int(np.bitwise_xor.reduce(mixed * mixed + (mixed >> np.uint64(29))).view(np.int64)) if len(values) else 0


def prefixes(docs: DataFrame, ranks: Broadcast[Ranks], n: int, percent: int) -> DataFrame:
    """``doc_id, text_key, set_id, size, place, prefix, unit, spread`` of every document. The prefix
    leaves out n-grams that are certainly unique, since no other set can share them; ``place``
    is where the rest starts. ``spread`` counts the rest by parts of the hash range."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in text_blocks(utf8(batch["text"]), _BLOCK):
                sets = [_ordered(g, ranks.value) for g in _ngrams(texts, n)]
                ends = [len(s) + (-percent * len(s)) // 100 + 1 if len(s) else 0 for s in sets]
                starts = [int(np.searchsorted(s, _REPEATED)) for s in sets]
                places = [min(start, end) for start, end in zip(starts, ends)]
                spreads = [_spread(s[start:]) for s, start in zip(sets, starts)]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first : first + len(texts)].to_numpy(),
                    "text_key": batch["text_key"].iloc[first : first + len(texts)].to_numpy(),
                    "set_id": [_set_id(s) for s in sets],
                    "size": [len(s) for s in sets],
                    "place": places,
                    "prefix": [s[a:b] for s, a, b in zip(sets, places, ends)],
                    "unit": [unit for unit, _ in spreads],
                    "spread": [spread for _, spread in spreads],
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_pass(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), each,
        f"doc_id {kind}, text_key long, set_id long, size int, place int, prefix array<long>, unit int, spread array<tinyint>",
    )


def shared_prefixes(found: DataFrame) -> DataFrame:
    """``gram, set_id, size, place, hub`` for prefix n-grams that different sets share; the hub
    is the least of these sets."""
    grams = found.select("set_id", "size", F.col("place").alias("_first"), F.posexplode("prefix").alias("_at", "gram"))
    hubs = grams.groupBy("gram").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("_last")).where("hub < _last")
    rows = grams.select("gram", "set_id", "size", (F.col("_first") + F.col("_at")).alias("place")).distinct()
    return cut_lineage(rows.join(hubs.select("gram", "hub"), "gram"))


def families(shared: DataFrame) -> DataFrame:
    """``set_id, family``: the least set that a set reaches over shared prefixes in two steps."""
    near = shared.groupBy("set_id").agg(F.min("hub").alias("family"))
    around = shared.select("gram", "set_id").join(near, "set_id")
    least = around.groupBy("gram").agg(F.min("family").alias("family"))
    return cut_lineage(shared.select("gram", "set_id").join(least, "gram").groupBy("set_id").agg(F.min("family").alias("family")))


def pairs_across(shared: DataFrame, family: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """``a, b``: sets of different families that share a prefix n-gram and may be similar."""
    one = shared.join(family, "set_id").select("gram", "set_id", "size", "place", "family")
    other = one.select("gram", *[F.col(c).alias(f"_{c}") for c in ("set_id", "size", "place", "family")])
    needed = F.ceil(percent * (F.col("size") + F.col("_size")) / F.lit(100 + percent))
    reach = F.least("place", "_place") + F.least(F.col("size") - F.col("place"), F.col("_size") - F.col("_place"))
    pairs = (
        one.join(other, "gram")
        .where(
            (F.col("family") < F.col("_family"))
            & (100 * F.least("size", "_size") >= percent * F.greatest("size", "_size"))
            & (reach >= needed)
        )
        .select(F.col("set_id").alias("a"), F.col("_set_id").alias("b"), needed.alias("needed"))
        .distinct()
    )
    # Suffix filter: in each part of the hash range, two sets share no more than the smaller count.
    spread = found.groupBy("set_id").agg(F.first(F.struct("unit", "spread")).alias("of"))
    both = pairs.join(spread.select(F.col("set_id").alias("a"), F.col("of").alias("one")), "a").join(
        spread.select(F.col("set_id").alias("b"), F.col("of").alias("other")), "b"
    )
    least = F.zip_with(
        "one.spread", "other.spread", lambda x, y: F.least(x * F.col("one.unit"), y * F.col("other.unit"))
    )
    return cut_lineage(both.where(F.aggregate(least, F.lit(0), lambda total, x: total + x) >= F.col("needed")).select("a", "b"))


def comparison_groups(family: DataFrame, pairs: DataFrame) -> DataFrame:
    """``group, set_id, left, right``: groups of sets in which every left one is to be compared
    with every right one. A family is one group, or one for each pair of its blocks; so are a
    set and its partners in other families."""

    def blocks(members: str) -> Column:
        return F.ceil(F.col(members) / FAMILY_BLOCK).cast("int")

    sizes = family.groupBy("family").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64("set_id"), blocks("members").cast("long")).cast("int")
    placed = family.join(sizes, "family").withColumn("own", own)
    within = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks("members") - 1))).select(
        F.struct("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("group"),
        "set_id",
        (F.col("own") <= F.col("other")).alias("left"),
        (F.col("own") >= F.col("other")).alias("right"),
    )
    partners = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("members"))
    block = F.pmod(F.xxhash64("b"), blocks("members").cast("long")).cast("int")
    around = pairs.join(partners, "a").select(
        F.struct(F.col("a").alias("family"), F.lit(-1).alias("low"), block.alias("high")).alias("group"), "a", "b"
    )
    hubs = around.select("group", F.col("a").alias("set_id"), F.lit(True).alias("left"), F.lit(False).alias("right"))
    return cut_lineage(
        within.unionByName(hubs.distinct()).unionByName(
            around.select("group", F.col("b").alias("set_id"), F.lit(False).alias("left"), F.lit(True).alias("right"))
        )
    )


def shareable_ngrams(docs: DataFrame, found: DataFrame, wanted: DataFrame, ranks: Broadcast[Ranks], n: int) -> DataFrame:
    """``set_id, size, grams`` (sorted longs as bytes) of at least the wanted sets, each from the
    documents of one id; rows that repeat an id may repeat a set. N-grams that are certainly
    unique only count in ``size``."""
    first = found.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(wanted.select("set_id"), "set_id", "left_semi")
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = collect_bits(first.select(bit.alias("bit")), "bit", FILTER_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = batch[has_bit(shared.value, batch["bit"].to_numpy())]
            for _, texts in text_blocks(utf8(chosen["text"]), _BLOCK):
                sets = [_ordered(g, ranks.value) for g in _ngrams(texts, n)]
                yield pd.DataFrame({
                    "set_id": [_set_id(s) for s in sets],
                    "size": [len(s) for s in sets],
                    "grams": [s[np.searchsorted(s, _REPEATED) :].tobytes() for s in sets],
                })

    return text_pass(docs.select("text", bit.alias("bit")), each, "set_id long, size int, grams binary")


def _similar(overlap: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (one + other - overlap)


def group_links(
    group: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a group, comparing ``left`` with ``right`` ones.
    ``sizes`` count the unique n-grams too, which ``group`` leaves out.

    The overlaps of a set with all others are counted at once from the lists of sets that hold
    each of its n-grams.
    """
    held_sizes = np.array([len(s) for s in group])
    _, gram = np.unique(np.concatenate(group), return_inverse=True)
    owner = np.repeat(np.arange(len(group)), held_sizes)
    held = owner[np.argsort(gram, kind="stable")]
    ends = np.cumsum(np.bincount(gram))
    begins = np.concatenate([[0], ends[:-1]])
    offsets = np.cumsum(held_sizes) - held_sizes
    root = np.arange(len(group))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for k in np.flatnonzero(left):
        own = gram[offsets[k] : offsets[k] + held_sizes[k]]
        own = own[ends[own] - begins[own] > 1]
        if not len(own):
            continue
        overlap = np.bincount(np.concatenate([held[begins[g] : ends[g]] for g in own]), minlength=len(group))
        for other in np.flatnonzero(_similar(overlap, sizes, sizes[k], percent) & right):
            a, b = top(k), top(other)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((k, int(other)))
    return links


def links_in_groups(members: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between similar sets, from ``group, set_id, left, right, size, grams``."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("set_id").drop_duplicates("set_id")
        sets = [np.frombuffer(g, dtype=np.int64) for g in group["grams"]]
        ids = group["set_id"].to_numpy()
        links = group_links(sets, group["size"].to_numpy(), group["left"].to_numpy(), group["right"].to_numpy(), percent)
        if sum(map(len, sets)) > _LARGE:
            release_memory()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"])

    return members.groupBy("group").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_key, size, component_id, class_id``: the number of distinct word n-grams of
    each document, and the least ``doc_id`` that links lead to, itself included.

    Documents link when their n-gram sets have a Jaccard similarity of ``percent`` hundredths
    or more. Null and blank texts have no n-grams and link with nothing; their ``class_id`` is
    null, all others share it within their class. Rows that repeat an id are documents of their
    own, which ``text_key`` (``xxhash64`` of the text) tells apart.
    """
    with brief_shuffles(docs.sparkSession):
        ranks = docs.sparkSession.sparkContext.broadcast(ngram_ranks(docs, n))
        found = cut_lineage(prefixes(docs, ranks, n, percent))
        shared = shared_prefixes(found.where("size > 0"))
        family = families(shared)
        groups = comparison_groups(family, pairs_across(shared, family, found, percent))
        sets = shareable_ngrams(docs, found.select("doc_id", "set_id"), groups.select("set_id"), ranks, n)
        links = links_in_groups(sets.join(groups, "set_id"), percent)
        roots = connected_components(links)
    firsts = found.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("_first"))
    rooted = firsts.join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "_first", F.coalesce("root", "set_id").alias("_root"))
    least = rooted.groupBy("_root").agg(F.min("_first").alias("_least"))
    classes = rooted.join(least, "_root").select(F.col("set_id").alias("_set"), "_least", "_root")
    own = F.when(F.col("size") > 0, F.col("set_id"))
    return found.select("doc_id", "text_key", "size", own.alias("_own")).join(classes, F.col("_own") == F.col("_set"), "left").select(
        "doc_id",
        "text_key",
        F.col("size").cast("long").alias("size"),
        F.coalesce("_least", "doc_id").alias("component_id"),
        F.col("_root").alias("class_id"),
    )


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document: four-word shingles, similarity 0.85 and more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, n=4, percent=85).select("doc_id", F.col("size").alias("n_shingles"), "component_id")
