"""Hashes of words and of runs of words, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def text_blocks(texts: list[bytes], size: int) -> Iterator[tuple[int, list[bytes]]]:
    """Successive texts of about ``size`` bytes together, with the place of the first. A
    longer text is a block of its own."""
    start, held = 0, 0
    for k, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, texts[start:k]
            start, held = k, 0
        held += len(text)
    if start < len(texts):
        yield start, texts[start:]


def hash_words(split: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in a row, and the number of words of each text."""
    lengths = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    words = np.empty(int(lengths.sum()), dtype=object)
    at = 0
    for own in split:
        words[at : at + len(own)] = own
        at += len(own)
    return pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64), lengths


def hash_runs(words: np.ndarray, length: int, multiplier: int = MULTIPLIER) -> np.ndarray:
    """Polynomial hash of the ``length`` words from each place on; places too near the end
    have 0. Runs of doubling length are joined, so the work grows with its logarithm."""
    out, covered, block, size = None, 0, words, 1
    while size <= length:
        if length & size:
            if out is None:
                out = block
            else:  # the shorter run goes behind the block
                out = _joined(block, out, size, covered, multiplier)
            covered += size
        block, size = _joined(block, block, size, size, multiplier), size * 2
    result = np.zeros(len(words), dtype=np.uint64)
    result[: len(out)] = out
    return result


def _joined(first: np.ndarray, second: np.ndarray, first_size: int, second_size: int, multiplier: int) -> np.ndarray:
    n = max(0, min(len(first), len(second) - first_size))
    return first[:n] * np.uint64(pow(multiplier, second_size, _MASK + 1)) + second[first_size : first_size + n]


def starts_inside(lengths: np.ndarray, run: int) -> np.ndarray:
    """Whether the run of words from each place on stays inside its text."""
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(int(lengths.sum()))
    return left >= run
