"""Scoring text with a probabilistic suffix tree.

The symbols are bytes of lower-cased words, each with a space behind it, and an end mark.
Contexts of up to four symbols are counted over all training texts. A context stays in the
tree when the next symbol's distribution there differs enough from that of its suffix, by a
likelihood ratio. Distributions are smoothed with their suffix's, and each symbol is scored
in the state of the longest context that the tree holds. The product over a word's symbols is
mixed with the word's frequency.

For comparison, every text also gets its probability under single-word counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagement.functions.storage import cut_lineage
from engagement.llm.native_text import held_out
from engagement.llm.text_pass import text_pass, utf8

DEPTH = 4
SYMBOL_BITS = 6
SYMBOLS = 1 << SYMBOL_BITS
#: The last symbol stands for all bytes that the alphabet leaves out; 0 marks a text's end.
OTHER = SYMBOLS - 1
#: A context stays when it was seen this often and gains this much log likelihood.
MIN_SEEN = 20
MIN_GAIN = 10.0
SMOOTHING = 4.0
#: Weight of word frequencies beside the tree.
WORD_SHARE = 0.5
#: Words with counts that every task holds; the rest are looked up by a join.
SHARED_WORDS = 1 << 19
_PIECE = 4_000_000
_END_WORD = 0


@dataclass
class SuffixTree:
    symbol_of: np.ndarray  # of each byte
    log_other: float  # log10 share of one byte among those that OTHER stands for
    states: np.ndarray  # rows of (length, context); the root is first
    log_p: np.ndarray  # states by symbols, log10

    def state_of_context(self) -> np.ndarray:
        """The longest state of each context. The latest symbol is the highest digit, so all
        contexts that end alike are neighbours and longer states overwrite shorter ones."""
        table = np.zeros(SYMBOLS**DEPTH, dtype=np.int32)
        for k, (length, context) in enumerate(self.states):
            width = SYMBOLS ** (DEPTH - length)
            table[context * width : (context + 1) * width] = k
        return table


def _normalised(text: bytes) -> tuple[bytes, list[bytes]]:
    words = text.lower().split()
    return b" ".join([*words, b""]), words


def _pieces(texts: list[bytes]):
    """Runs of texts of bounded size, so that the arrays of one step stay small."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > _PIECE:
            yield start, texts[start:k]
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


def _symbols(texts: list[bytes], symbol_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts and next symbols of joined texts, and where each text starts.

    After each text come its end mark and padding that gives the next one an empty context.
    """
    gap = b" " * DEPTH
    stream = symbol_of[np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint8)]
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + DEPTH
    starts = DEPTH + np.cumsum(lengths) - lengths
    ends = starts + lengths - DEPTH
    for k in range(DEPTH):
        stream[k] = 0
        stream[ends + k] = 0
    context = np.zeros(len(stream) - DEPTH, dtype=np.uint32)
    for back in range(1, DEPTH + 1):
        context |= stream[DEPTH - back : len(stream) - back].astype(np.uint32) << np.uint32(SYMBOL_BITS * (DEPTH - back))
    following = stream[DEPTH:]
    return context, following, starts - DEPTH


def _scored(following: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """False in the padding behind end marks."""
    keep = np.ones(len(following), dtype=bool)
    for k in range(1, DEPTH):
        keep[starts[1:] - k] = False
        keep[len(following) - k] = False
    return keep


def _word_hashes(words: list[bytes]) -> np.ndarray:
    if not words:
        return np.zeros(0, dtype=np.int64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False).view(np.int64)


def choose_alphabet(docs: DataFrame) -> tuple[np.ndarray, float]:
    """The commonest bytes of all texts."""

    def count(batches):
        n = np.zeros(256, dtype=np.int64)
        for batch in batches:
            for text in utf8(batch["text"]):
                stream = np.frombuffer(_normalised(text)[0], dtype=np.uint8)
                for k in range(0, len(stream), _PIECE):
                    n += np.bincount(stream[k : k + _PIECE], minlength=256)
        yield pd.DataFrame({"byte": np.arange(256), "n": n})

    counted = text_pass(docs.select("text"), count, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(256, dtype=np.int64)
    seen[counted["byte"]] = counted["n"]
    symbol_of = np.full(256, OTHER, dtype=np.uint8)
    symbol_of[np.argsort(-seen, kind="stable")[: SYMBOLS - 2]] = np.arange(1, SYMBOLS - 1)
    return symbol_of, -float(np.log10(np.sum(symbol_of == OTHER)))


def count_corpus(docs: DataFrame, symbol_of: np.ndarray) -> DataFrame:
    """``is_word, key, n``: how often each word (by hash) and each context with its next
    symbol occurs in all texts. Tasks count first, so common keys are no hot keys."""

    def count(batches):
        for batch in batches:
            for _, texts in _pieces(utf8(batch["text"])):
                normal = [_normalised(t) for t in texts]
                words, n = np.unique(_word_hashes([w for _, own in normal for w in own]), return_counts=True)
                yield pd.DataFrame({"is_word": True, "key": np.append(words, _END_WORD), "n": np.append(n, len(texts))})
                context, following, starts = _symbols([t for t, _ in normal], symbol_of)
                code = (context << np.uint32(SYMBOL_BITS)) | following
                code, n = np.unique(code[_scored(following, starts)], return_counts=True)
                yield pd.DataFrame({"is_word": False, "key": code.astype(np.int64), "n": n})

    counted = text_pass(docs.select("text"), count, "is_word boolean, key long, n long")
    return cut_lineage(counted.groupBy("is_word", "key").agg(F.sum("n").alias("n")))


def grow_tree(counts: DataFrame, symbol_of: np.ndarray, log_other: float) -> SuffixTree:
    """Keep the contexts that pass the divergence test and smooth their distributions."""
    context = F.shiftright("key", SYMBOL_BITS)
    levels = F.explode(
        F.array(*[F.struct(F.lit(k).alias("length"), F.shiftright(context, SYMBOL_BITS * (DEPTH - k)).alias("context")) for k in range(DEPTH + 1)])
    )
    nodes = (
        counts.where(~F.col("is_word"))
        .select(levels.alias("at"), F.col("key").bitwiseAND(F.lit(SYMBOLS - 1)).alias("symbol"), "n")
        .groupBy("at.length", "at.context", "symbol")
        .agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum("n").over(Window.partitionBy("length", "context")))
    )
    nodes = cut_lineage(nodes.where((F.col("total") >= MIN_SEEN) | (F.col("length") == 0)))
    suffix = nodes.select(
        (F.col("length") + 1).alias("length"), F.col("context").alias("_suffix"), "symbol",
        F.col("n").alias("_n"), F.col("total").alias("_total"),
    )
    gain = F.sum(F.col("n") * F.log((F.col("n") / F.col("total")) / (F.col("_n") / F.col("_total"))))
    kept = (
        nodes.withColumn("_suffix", F.shiftright("context", SYMBOL_BITS))
        .join(suffix, ["length", "_suffix", "symbol"])
        .groupBy("length", "context")
        .agg(gain.alias("gain"))
        .where(F.col("gain") >= MIN_GAIN)
    )
    rows = nodes.join(kept.select("length", "context"), ["length", "context"], "left_semi").unionByName(
        nodes.where("length = 0")
    )
    table = rows.select("length", "context", "symbol", "n").toPandas().sort_values(["length", "context"])
    states = table[["length", "context"]].drop_duplicates().to_numpy(dtype=np.int64)
    if not len(states) or states[0, 0]:
        states = np.concatenate([np.zeros((1, 2), dtype=np.int64), states])
    place = {(int(a), int(b)): k for k, (a, b) in enumerate(states)}
    p = np.zeros((len(states), SYMBOLS))  # counts first, then overwritten row by row
    at = pd.MultiIndex.from_arrays(states.T).get_indexer(pd.MultiIndex.from_frame(table[["length", "context"]]))
    p[at, table["symbol"].to_numpy(dtype=np.int64)] = table["n"]
    for k, (length, own) in enumerate(states):  # shorter contexts come first
        lower = np.full(SYMBOLS, 1 / SYMBOLS)
        while length:
            length, own = length - 1, own >> SYMBOL_BITS
            if (int(length), int(own)) in place:
                lower = p[place[int(length), int(own)]]
                break
        p[k] = (p[k] + SMOOTHING * lower) / (p[k].sum() + SMOOTHING)
    return SuffixTree(symbol_of, log_other, states, np.log10(p, out=p).astype(np.float32))


def common_words(words: DataFrame) -> pd.DataFrame:
    """``key, n`` of the commonest words: all counts from the smallest one at which at most
    ``SHARED_WORDS`` words remain."""
    # Few rows: k different counts need a corpus of at least k * k / 2 words.
    sizes = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas()
    sizes = sizes.sort_values("n", ascending=False)
    fits = sizes[sizes["words"].cumsum() <= SHARED_WORDS]
    least = int(fits["n"].min()) if len(fits) else 2**62
    return words.where(F.col("n") >= least).select("key", "n").toPandas().sort_values("key")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every whole text.

    Null texts count as empty and hold the end mark alone. ``base_score`` adds one to the
    count of every word. Words beyond the shared ones are first scored as unseen; a join on
    their hash then adds what their counts make of it. They are rare, so none is a hot key.
    """
    symbol_of, log_other = choose_alphabet(training)
    counts = count_corpus(training, symbol_of)
    tree = grow_tree(counts, symbol_of, log_other)
    words = counts.where("is_word").where("n > 0").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    shared = docs.sparkSession.sparkContext.broadcast((tree, common_words(words)))
    one_word = WORD_SHARE / (total + distinct + 1)

    def score(batches):
        own_tree, common = shared.value
        state_of, log_p = own_tree.state_of_context(), own_tree.log_p
        keys, n = common["key"].to_numpy(), common["n"].to_numpy()
        for batch in batches:
            for first, texts in _pieces(utf8(batch["text"])):
                normal = [_normalised(t) for t in texts]
                context, following, starts = _symbols([t for t, _ in normal], own_tree.symbol_of)
                each = log_p[state_of[context], following]
                each[following == OTHER] += own_tree.log_other
                each[~_scored(following, starts)] = 0
                sizes = np.array([len(own) for _, own in normal]) + 1
                hashes = np.concatenate([np.append(_word_hashes(own), _END_WORD) for _, own in normal])
                of = np.repeat(np.arange(len(texts)), sizes)
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                found = keys[at] == hashes if len(keys) else np.zeros(len(hashes), dtype=bool)
                count = n[at[found]]
                lengths = np.concatenate([[*map(len, own), DEPTH - 1] for _, own in normal]).astype(np.int64) + 1
                token = np.power(10.0, np.add.reduceat(each.astype(np.float64), np.cumsum(lengths) - lengths).clip(min=-300))
                token *= 1 - WORD_SHARE
                token += one_word
                token[found] += one_word * count
                cuts = np.searchsorted(of[~found], np.arange(1, len(texts)))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first : first + len(texts)].to_numpy(),
                    "n_tokens": sizes,
                    "known": np.bincount(of[found], minlength=len(texts)),
                    "log_counts": np.bincount(of[found], weights=np.log10(count + 1), minlength=len(texts)),
                    "score": np.bincount(of, weights=np.log10(token), minlength=len(texts)),
                    "rare": np.split(hashes[~found], cuts),
                    "rare_share": np.split((one_word / token[~found]).astype(np.float32), cuts),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = text_pass(
        docs.select("doc_id", "text"), score,
        f"doc_id {kind}, n_tokens long, known long, log_counts double, score double, rare array<long>, rare_share array<float>",
    )
    scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()))
    looked_up = (
        scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("key"), F.col("rare_share").alias("share"))).alias("key", "share"))
        .join(words, "key")
        .groupBy("row")
        .agg(
            F.count(F.lit(1)).alias("_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("_log_counts"),
            F.sum(F.log10(1 + F.col("n") * F.col("share").cast("double"))).alias("_score"),
        )
    )
    base = F.col("log_counts") + F.coalesce("_log_counts", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 7, 2)
    return score_texts(docs, docs.where(~out)).withColumn("held_out", out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
