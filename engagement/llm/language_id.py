"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of four characters inside padded words.
All models share one sorted array of n-gram hashes per order, with a column of log
probabilities per language. A text gets the language of the lowest cross-entropy per
character; a logistic fit on the lead over the runner-up gives the confidence, below which
callers may reject.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.llm.logistic import apply_logistic, fit_logistic
from engagement.llm.native_text import WHITE_SPACE, held_out, word_array
from engagement.llm.text_pass import text_pass

ORDER = 4
DISCOUNT = 0.75
#: Share of a character that no model has seen.
UNSEEN = 1e-5
#: Texts of each language that are learned from, and as many more that calibrate.
MAX_TEXTS = 500
#: Words whose scores a task remembers.
_REMEMBERED = 300_000
#: Words that are scored at once.
_STEP = 20_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModels:
    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)  # of each order, sorted hashes
    log_p: list[np.ndarray] = field(default_factory=list)  # n-grams by languages
    back_off: list[np.ndarray] = field(default_factory=list)  # as contexts of the next order
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2))


def _hashes(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Rolling hashes of 1 to ORDER characters that end at each place, and the word of each
    place (-1 in the padding that no model scores)."""
    text = "".join(" " * (ORDER - 1) + w + " " for w in words)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + ORDER
    of = np.repeat(np.arange(len(words)), lengths)
    within = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = [points * _MULTIPLIER]
    for _ in range(ORDER - 1):
        longer = np.zeros_like(points)
        longer[1:] = (hashes[-1][:-1] ^ (hashes[-1][:-1] >> np.uint64(29))) * _MULTIPLIER
        hashes.append((longer + points) * _MULTIPLIER)
    return hashes, np.where(within >= ORDER - 1, of, -1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted ``keys``, -1 where missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def build_models(counts: pd.DataFrame) -> LanguageModels:
    """Models from ``lang, word, n``: how often each language's texts hold a word."""
    models = LanguageModels(sorted(counts["lang"].unique()))
    grams = []  # for each language and order: hash, suffix hash, context hash, count
    for lang in models.languages:
        own = counts[counts["lang"] == lang]
        hashes, of = _hashes(list(own["word"]))
        scored = np.flatnonzero(of >= 0)
        weight = own["n"].to_numpy(dtype=float)[of[scored]]
        orders: list[tuple[np.ndarray, ...]] = []
        for n in range(ORDER, 0, -1):
            key, first, inverse = np.unique(hashes[n - 1][scored], return_index=True, return_inverse=True)
            if n == ORDER:
                count = np.bincount(inverse, weights=weight)
            else:  # in how many longer n-grams it occurs
                count = np.bincount(np.searchsorted(key, orders[-1][1]), minlength=len(key)).astype(float)
            at = scored[first]
            shorter = hashes[n - 2] if n > 1 else np.zeros_like(hashes[0])
            orders.append((key, shorter[at], shorter[at - 1], count))
        grams.append(orders[::-1])
    for n in range(1, ORDER + 1):
        every = [np.stack(g[n - 1][:3]) for g in grams]
        stacked = np.concatenate(every, axis=1)
        key, first = np.unique(stacked[0], return_index=True)
        suffix, context = stacked[1][first], stacked[2][first]
        log_p = np.empty((len(key), len(grams)), dtype=np.float32)
        if n > 1:
            below, opened = _find(models.keys[-1], suffix), _find(models.keys[-1], context)
            models.back_off.append(np.zeros((len(models.keys[-1]), len(grams)), dtype=np.float32))
        for k, g in enumerate(grams):
            own, _, own_context, count = g[n - 1]
            contexts, group = np.unique(own_context, return_inverse=True)
            total = np.bincount(group, weights=count)
            left = DISCOUNT * np.bincount(group) / total
            if n > 1:
                at = _find(models.keys[-1], contexts)
                models.back_off[-1][at[at >= 0], k] = np.log(left[at >= 0])
                lower = np.exp(models.log_p[-1][below, k].astype(float))
                # A context that this language lacks passes on all of its weight.
                share = np.where(opened >= 0, np.exp(models.back_off[-1][opened, k].astype(float)), 1.0)
            else:
                lower, share = np.full(len(key), UNSEEN), np.full(len(key), left[0])
            p = share * lower
            p[np.searchsorted(key, own)] += (count - DISCOUNT).clip(min=0) / total[group]
            log_p[:, k] = np.log(p)
        models.keys.append(key)
        models.log_p.append(log_p)
    return models


def score_words(words: list[str], models: LanguageModels) -> np.ndarray:
    """Log probability of each word in each language."""
    hashes, of = _hashes(words)
    at = _find(models.keys[0], hashes[0])
    current = np.where((at >= 0)[:, None], models.log_p[0][at], np.float32(np.log(UNSEEN)))
    for n in range(2, ORDER + 1):
        context = np.concatenate([[-1], at[:-1]])
        passed = np.where((context >= 0)[:, None], models.back_off[n - 2][context], np.float32(0))
        at = _find(models.keys[n - 1], hashes[n - 1])
        current = np.where((at >= 0)[:, None], models.log_p[n - 1][at], current + passed)
    scored = of >= 0
    return np.stack(
        [np.bincount(of[scored], weights=current[scored, k], minlength=len(words)) for k in range(len(models.languages))], axis=1
    )


class _Scorer:
    """Scores texts and remembers the words it has seen, up to a bound."""

    def __init__(self, models: LanguageModels):
        self.models, self.place, self.scores = models, {}, []

    def __call__(self, texts: list[str]) -> np.ndarray:
        """For each text, minus the log probability per character in every language."""
        split = [t.lower().split() for t in texts]
        new = list(set().union(*split).difference(self.place)) if split else []
        if len(self.place) + len(new) > _REMEMBERED:
            self.place, self.scores, new = {}, [], list(set().union(*split))
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            steps = [score_words(new[k : k + _STEP], self.models) for k in range(0, len(new), _STEP)]
            self.scores = [np.concatenate([*self.scores, *steps])]
        out = np.zeros((len(texts), len(self.models.languages)))
        for k, words in enumerate(split):
            if words:
                at = np.fromiter(map(self.place.__getitem__, words), dtype=np.int64, count=len(words))
                out[k] = -self.scores[0][at].sum(axis=0) / (sum(map(len, words)) + len(words))
        return out


def _leads(entropy: np.ndarray) -> np.ndarray:
    """How far the best language leads the second, per character."""
    ordered = np.sort(entropy, axis=1)
    return (ordered[:, 1] - ordered[:, 0])[:, None] if entropy.shape[1] > 1 else np.ones((len(entropy), 1))


def identify_language(docs: DataFrame, models: LanguageModels, min_score: float = 0.5) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is everything when
    no language was learned. ``rejected`` marks predictions less sure than ``min_score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        scorer = _Scorer(shared.value)
        names = np.array([*shared.value.languages, "und"], dtype=object)
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            known = np.fromiter((any(map(str.isalpha, t)) for t in texts), dtype=bool, count=len(texts)) & (len(names) > 1)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if known.any():
                entropy = scorer([t for t, k in zip(texts, known) if k])
                best[known] = entropy.argmin(axis=1)
                score[known] = apply_logistic(_leads(entropy), shared.value.weights)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names[best], "score": score, "rejected": score < min_score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_pass(docs.select("doc_id", "text"), predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def fit_languages(labelled: DataFrame) -> LanguageModels:
    """Learn from ``doc_id, text, lang``; rows without text or language are ignored.

    About ``MAX_TEXTS`` texts of each language, chosen by hash, give the models, and as many
    others the calibration. The models always get a language's first text by hash that has
    words, so that no language is missing. Words are counted on the cluster.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    order = F.shiftrightunsigned(F.xxhash64(F.lit("lang"), "text"), 1)
    worded = F.btrim("text", F.lit(WHITE_SPACE)) != ""
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("_texts"), F.min(F.when(worded, order)).alias("_first"))
    draw = order / F.lit(float(2**63)) * F.greatest("_texts", F.lit(2 * MAX_TEXTS))
    sample = usable.join(F.broadcast(sizes), "lang").withColumn("_draw", F.when(order == F.col("_first"), 0.0).otherwise(draw))
    words = sample.where(F.col("_draw") < MAX_TEXTS).select("lang", F.explode(word_array(F.lower("text"))).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).toPandas()
    if counts.empty:
        return LanguageModels([])
    models = build_models(counts)
    rest = sample.where((F.col("_draw") >= MAX_TEXTS) & (F.col("_draw") < 2 * MAX_TEXTS))
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def leads(batches):
        scorer = _Scorer(shared.value)
        names = np.array(shared.value.languages, dtype=object)
        for batch in batches:
            entropy = scorer(list(batch["text"]))
            yield pd.DataFrame({"lead": _leads(entropy)[:, 0], "right": names[entropy.argmin(axis=1)] == batch["lang"].to_numpy()})

    seen = text_pass(rest.select("text", "lang"), leads, "lead double, right boolean").toPandas()
    models.weights = fit_logistic(seen[["lead"]].to_numpy(dtype=float), seen["right"].to_numpy(dtype=float))
    return models


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    models = fit_languages(docs.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id"), 5, 0)))
    return identify_language(docs, models).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "lang_pred", "score", "rejected"
    )
