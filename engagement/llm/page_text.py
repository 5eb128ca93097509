"""Main text of web pages by a linear-chain conditional random field over their blocks.

Every leaf block is part of the article or not. The score of a labelling adds what the tags
and names around a block and the shape of its text say, and how likely the article goes on or
ends from one block to the next, within one container and across containers. Training maximises
the likelihood of labelled pages; Viterbi decoding finds a page's best labelling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.functions.shipping import ship_package
from engagement.llm.page_blocks import Block, leaf_blocks
from engagement.llm.sample_pages import sample_pages
from engagement.llm.text_pass import limit_batches

#: Labelled blocks that a tag or name must stand around, to be a feature.
MIN_BLOCKS = 8
_STEPS = 300
_RIDGE = 2e-5


@dataclass
class PageModel:
    """Weights in favour of the article: of features, of the first block, and
    ``moves[kind][before][now]`` between neighbours (kind 1: in the same container)."""

    weights: dict[str, float]
    first: float
    moves: list[list[list[float]]]


def _shape(block: Block) -> tuple[str, ...]:
    """Features of a block's own text and element."""
    text, share = block.text, block.linked / len(block.text)
    return (
        f"tag:{block.tag}",
        f"length:{min(len(text).bit_length(), 10)}",
        "end:sentence" if text[-1] in ".!?…。！？\"”»" else "end:open",
        "links:all" if share > 0.8 else "links:some" if share > 0.2 else "links:few",
        "sign:copyright" if "©" in text else "sign:none",
    )


def _kinds(blocks: list[Block]) -> list[int]:
    return [int(a.container == b.container) for a, b in zip(blocks, blocks[1:])]


def label_blocks(blocks: list[Block], text: str) -> list[int]:
    """1 for each block that comes next in the article's text, else 0."""
    labels, at = [], 0
    for block in blocks:
        end = at + len(block.text)
        labels.append(int(text.startswith(block.text, at) and text[end : end + 1] in ("", " ")))
        at = end + 1 if labels[-1] else at
    return labels


def fit_page_model(labelled: Iterable[tuple[str, str]]) -> PageModel:
    """Fit to pages and the text of the article in each.

    Runs where it is called, on as many pages as the caller passes; a few hundred are plenty.
    """
    pages = [(blocks, label_blocks(blocks, text)) for blocks, text in ((list(leaf_blocks(h)), t) for h, t in labelled) if blocks]
    seen: dict[str, int] = {}
    for blocks, _ in pages:
        for block in blocks:
            for name in (*block.around, *_shape(block)):
                seen[name] = seen.get(name, 0) + 1
    place = {name: k for k, name in enumerate(sorted(n for n, count in seen.items() if count >= MIN_BLOCKS))}
    longest = max((len(blocks) for blocks, _ in pages), default=1)
    x = np.zeros((len(pages), longest, len(place)), dtype=np.float32)
    label = np.zeros((len(pages), longest), dtype=np.int64)
    real = np.zeros((len(pages), longest), dtype=bool)
    kind = np.zeros((len(pages), longest), dtype=np.int64)
    for p, (blocks, labels) in enumerate(pages):
        label[p, : len(blocks)], real[p, : len(blocks)] = labels, True
        kind[p, 1 : len(blocks)] = _kinds(blocks)
        for t, block in enumerate(blocks):
            x[p, t, [place[n] for n in (*block.around, *_shape(block)) if n in place]] = 1
    weights = _maximise(x, label, real, kind)
    moves = weights[len(place) + 1 :].reshape(2, 2, 2)
    return PageModel({n: float(weights[k]) for n, k in place.items()}, float(weights[len(place)]), moves.tolist())


def _maximise(x: np.ndarray, label: np.ndarray, real: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Feature weights, the first block's weight and the moves, by Adam on the log-likelihood."""
    pages, steps, features = x.shape
    flat, blocks = x.reshape(-1, features), max(1, int(real.sum()))
    wanted = np.zeros((2, 2, 2))
    np.add.at(wanted, (kind[:, 1:][real[:, 1:]], label[:, :-1][real[:, 1:]], label[:, 1:][real[:, 1:]]), 1)
    weights = np.zeros(features + 9)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        score = np.zeros((pages, steps, 2))
        score[:, :, 1] = (flat @ weights[:features].astype(np.float32)).reshape(pages, steps)
        score[:, 0, 1] += weights[features]
        moves = weights[features + 1 :].reshape(2, 2, 2)
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, steps):
            reached = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves[kind[:, t]], axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], reached, ahead[:, t - 1])
        for t in range(steps - 1, 0, -1):
            reached = np.logaddexp.reduce(moves[kind[:, t]] + (score[:, t] + back[:, t])[:, None, :], axis=2)
            back[:, t - 1] = np.where(real[:, t, None], reached, back[:, t])
        whole = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        share = np.exp(ahead[:, :, 1] + back[:, :, 1] - whole[:, None]) * real
        onward = (score + back)[:, 1:, None, :] - whole[:, None, None, None]
        pairs = np.exp(ahead[:, :-1, :, None] + moves[kind[:, 1:]] + onward) * real[:, 1:, None, None]
        expected = np.stack([pairs[kind[:, 1:] == k].sum(axis=0) for k in (0, 1)])
        missed = (label * real - share).astype(np.float32)
        gradient = np.r_[missed.ravel() @ flat, missed[:, 0].sum(), (wanted - expected).ravel()] / blocks - _RIDGE * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


class Extractor:
    """Decodes pages with one model; remembers what the surroundings of blocks say."""

    def __init__(self, model: PageModel):
        self.model = model
        self.known: dict[frozenset[str], float] = {}

    def _score(self, block: Block) -> float:
        weights = self.model.weights
        around = self.known.get(block.around)
        if around is None:
            if len(self.known) > 100_000:
                self.known.clear()
            around = self.known[block.around] = sum(weights.get(n, 0.0) for n in sorted(block.around))
        return around + sum(weights.get(n, 0.0) for n in _shape(block))

    def labels(self, blocks: list[Block]) -> list[int]:
        """The best labelling by Viterbi."""
        if not blocks:
            return []
        out, inside = 0.0, self._score(blocks[0]) + self.model.first
        came: list[tuple[int, int]] = []
        for block, kind in zip(blocks[1:], _kinds(blocks)):
            (stay_out, enter), (leave, stay_in) = self.model.moves[kind]
            came.append((int(inside + leave > out + stay_out), int(inside + stay_in > out + enter)))
            out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + self._score(block)
        best = [int(inside > out)]
        for step in reversed(came):
            best.append(step[best[-1]])
        return best[::-1]

    def __call__(self, page: str) -> str:
        blocks = list(leaf_blocks(page))
        return " ".join(b.text for b, label in zip(blocks, self.labels(blocks)) if label)


def main_text(pages: DataFrame, model: PageModel, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the article's text in ``name`` (an existing column of that name is
    replaced). Null and empty pages, and pages without an article, give an empty text; repeated
    rows stay."""
    ship_package(pages.sparkSession)
    limit_batches(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        extractor = Extractor(shared.value)
        for batch in batches:
            yield pd.Series([extractor(page) if isinstance(page, str) else "" for page in batch], dtype=object)

    return pages.withColumn(name, extract(F.col(html)))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    extracted = main_text(pages, fit_page_model(sample_pages()))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
