"""Quality from compression: text that a dictionary of bad text shrinks better is bad.

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text
is compressed with both in short pieces, so that the dictionary counts in every part of a
long text. The difference of the two sizes over their sum, and how far the text shrinks at
all, are calibrated to a probability on labelled texts that built no dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.llm.logistic import apply_logistic, fit_logistic
from engagement.llm.native_text import held_out
from engagement.llm.text_pass import text_pass, utf8

DICTIONARY_BYTES = 32768
PIECE_BYTES = 512
#: Labelled texts that are learned from, for each label, and the longest one used.
MAX_LABELLED = 2500
MAX_TRAINING_CHARS = 1_000_000


@dataclass
class QualityModel:
    """Dictionaries by label (none: no such text was given) and calibration weights."""

    bad: bytes | None
    good: bytes | None
    weights: np.ndarray


def _dictionary(texts: list[bytes]) -> bytes | None:
    pieces = [t[i : i + 2 * PIECE_BYTES] for t in texts for i in range(0, len(t), 2 * PIECE_BYTES)]
    if not pieces:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few texts to choose from: they are the dictionary themselves
        return b"".join(pieces)[:DICTIONARY_BYTES].ljust(8, b" ")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=3,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )


def compression_features(texts: list[bytes], model: QualityModel) -> np.ndarray:
    """Size difference over size sum, and log of the smaller size over the raw size."""
    if model.bad is None or model.good is None:
        return np.zeros((len(texts), 2))
    bad, good = _compressor(model.bad).compress, _compressor(model.good).compress
    out = np.empty((len(texts), 2))
    for k, text in enumerate(texts):
        pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)] or [b""]
        as_bad, as_good = sum(len(bad(p)) for p in pieces), sum(len(good(p)) for p in pieces)
        out[k] = (as_bad - as_good) / (as_bad + as_good), np.log(min(as_bad, as_good) / (len(text) + 1))
    return out


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learn from ``doc_id, text, quality`` (0 or 1; other rows are ignored).

    At most ``MAX_LABELLED`` texts for each label are used, the first by a hash of the text.
    Half of them build the dictionaries, the other half calibrate.
    """
    usable = labelled.where(F.col("quality").isin(0, 1) & (F.length("text") <= MAX_TRAINING_CHARS))
    order = F.xxhash64("text")
    rows = [
        row
        for label in (0, 1)
        for row in usable.where(F.col("quality") == label).orderBy(order, "doc_id").limit(MAX_LABELLED).select("text", "quality").collect()
    ]
    texts = utf8(pd.Series([r.text for r in rows], dtype=object))
    labels = np.array([r.quality for r in rows], dtype=float)
    build = np.arange(len(rows)) % 2 == 0
    model = QualityModel(
        bad=_dictionary([t for t, y, b in zip(texts, labels, build) if b and not y]),
        good=_dictionary([t for t, y, b in zip(texts, labels, build) if b and y]),
        weights=np.zeros(3),
    )
    rest = [t for t, b in zip(texts, build) if not b]
    model.weights = fit_logistic(compression_features(rest, model), labels[~build])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every whole text; null texts count as empty. Higher is better."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            values = apply_logistic(compression_features(utf8(batch["text"]), shared.value), shared.value.weights)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": values})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_pass(docs.select("doc_id", "text"), score, f"doc_id {kind}, score double")


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose texts score at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            yield batch[apply_logistic(compression_features(utf8(batch["text"]), shared.value), shared.value.weights) >= threshold]

    return text_pass(docs, keep, docs.schema)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a quality label, outside the held-out fifth. The labels are narrowed to
    the sample that learning uses before they meet the texts, so the join stays small."""
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"), 5, 0))
    order = F.xxhash64("doc_id")
    sample = usable.where("quality = 0").orderBy(order).limit(MAX_LABELLED).unionByName(
        usable.where("quality = 1").orderBy(order).limit(MAX_LABELLED)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "quality")), "doc_id")


def classify_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Probability that each document is of good quality, and the verdict at ``threshold``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(labelled_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
