"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes cuts a text wherever it hits a value that depends on the
block size, so an edit only moves the cuts near it. Every chunk gives one character of the
signature. The block size doubles with the length of the text; each fingerprint holds the
signatures of two successive sizes, so texts of similar length always have one in common.
Signatures are compared by edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.llm.text_pass import text_pass

WINDOW = 7
SMALLEST_BLOCK = 4
#: A block size is used when it gives at least half as many chunks as this.
SIGNATURE = 64
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _rolling(data: bytes) -> np.ndarray:
    """A 64-bit hash of the seven bytes that end at each place (fewer at the start)."""
    values = np.frombuffer(bytes(WINDOW - 1) + data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    rolled = np.zeros(len(data), dtype=np.uint64)
    for back in range(WINDOW):  # nine bits for each byte, so that all seven count in full
        rolled |= values[WINDOW - 1 - back : len(values) - back] << np.uint64(9 * back)
    rolled *= _MULTIPLIER
    return (rolled ^ (rolled >> np.uint64(32))) * _MULTIPLIER


def _signature(rolled: np.ndarray, cuts: np.ndarray) -> str:
    """One character per chunk: the top bits of a sum over the rolling hashes in it."""
    starts = np.concatenate([[0], cuts + 1])
    starts = starts[starts < len(rolled)]
    if not len(starts):
        return ""
    mixed = np.add.reduceat(rolled, starts) * _MULTIPLIER
    return _ALPHABET[(mixed >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(text: str) -> str:
    """``block size:signature:signature at twice the size`` of a whole text."""
    data = text.encode("utf-8", "surrogatepass")
    rolled = _rolling(data)
    trigger = rolled >> np.uint64(20)
    block = SMALLEST_BLOCK
    cuts = np.flatnonzero((trigger & np.uint64(block - 1)) == 0)
    while len(cuts) >= SIGNATURE:
        block *= 2
        cuts = cuts[(trigger[cuts] & np.uint64(block - 1)) == 0]
    wider = cuts[(trigger[cuts] & np.uint64(2 * block - 1)) == 0]
    return f"{block}:{_signature(rolled, cuts)}:{_signature(rolled, wider)}"


def likeness(one: Column, other: Column) -> Column:
    """0 to 1: the best match of two fingerprints at a block size that both have.

    1 for equal fingerprints; 0 when no block size fits. The share of unedited characters is
    taken beyond a tenth, which unrelated signatures reach by chance.
    """

    def match(a: Column, b: Column) -> Column:
        longest = F.greatest(F.length(a), F.length(b))
        same = 1 - F.levenshtein(a, b) / F.greatest(longest, F.lit(1))
        return F.greatest(F.lit(0.0), (same - 0.1) / 0.9)

    a, b = F.split(one, ":"), F.split(other, ":")
    size_a, size_b = a[0].cast("long"), b[0].cast("long")
    return (
        F.when(one == other, F.lit(1.0))
        .when(size_a == size_b, F.greatest(match(a[1], b[1]), match(a[2], b[2])))
        .when(size_a == size_b * 2, match(a[1], b[2]))
        .when(size_b == size_a * 2, match(a[2], b[1]))
        .otherwise(F.lit(0.0))
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text; null counts as empty."""

    def each(batches):
        for batch in batches:
            prints = [fingerprint(t if isinstance(t, str) else "") for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_pass(docs.select("doc_id", "text"), each, f"doc_id {kind}, fingerprint string")


def _with_next(docs: DataFrame) -> DataFrame:
    """Documents in ranges of ascending ``doc_id``, each range followed by a copy of the first
    document behind it (``guest``), so that every task sees its documents' successors.

    Ranges end at quantiles of the ids. Only one id per range passes through the driver, and
    texts are shuffled once. Null ids come first; ties are ordered by a hash of the text.
    """
    spark = docs.sparkSession
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    quantiles = ids.select(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0]
    bounds = sorted(set(quantiles or []))
    part = F.lit(0)
    if bounds:  # number of bounds at or below the id
        place = F.aggregate(F.array(*map(F.lit, bounds)), F.lit(0), lambda n, x: n + (x <= F.col("doc_id")).cast("int"))
        part = F.coalesce(place, F.lit(0))
    placed = docs.select("doc_id", "text", part.alias("part"), F.xxhash64("text").alias("text_key"))
    firsts = placed.groupBy("part").agg(F.min(F.struct(F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("id"), "text_key")).alias("first")).collect()
    firsts = sorted((r["part"], r["first"]["id"], r["first"]["text_key"]) for r in firsts)
    if not firsts:
        return placed.withColumn("guest", F.lit(False))
    before = {firsts[k]: firsts[k - 1][0] for k in range(len(firsts))}  # the last range is followed by the first
    lead = spark.createDataFrame([(*key, to) for key, to in before.items()], "_part int, _id long, _key long, _to int")
    same = (placed["part"] == lead["_part"]) & (F.coalesce("doc_id", F.lit(-(2**63))) == lead["_id"]) & placed["text_key"].eqNullSafe(lead["_key"])
    guests = placed.join(F.broadcast(lead), same).dropDuplicates(["_to"]).select("doc_id", "text", F.col("_to").alias("part"), "text_key")
    return placed.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited copies, whose last quarter is replaced by the
    beginning of the next document's text (after the last document: the first)."""

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, part = None, None
        for batch in batches:
            rows = []
            for doc_id, text, at, guest in zip(batch["doc_id"], batch["text"], batch["part"], batch["guest"]):
                text = text if isinstance(text, str) else ""
                own = fingerprint(text)
                if held is not None and at == part:
                    before_id, before, before_print = held
                    cut = len(before) // 4
                    edited = before[: len(before) - cut] + text[:cut]
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append((before_id, len(before), digest, before_print, fingerprint(edited), own))
                held, part = (None if guest else (doc_id, text, own)), at
            yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])

    placed = _with_next(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    ordered = placed.repartition("part").sortWithinPartitions("part", "guest", F.col("doc_id").asc_nulls_first(), "text_key")
    return text_pass(
        ordered.select("doc_id", "text", "part", "guest"), edit,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string",
    )


def compare_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document's fingerprint is to its edited copy's and to the next
    document's."""
    prints = edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
