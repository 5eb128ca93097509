"""Bit sets that Spark fills and tasks read, of a size fixed beforehand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 32768


def collect_bits(members: DataFrame, column: str, size: int) -> np.ndarray:
    """Whether each of 0 to ``size`` - 1 is in ``column``, packed eight to a byte.

    The cluster merges members into buckets of 4 KB; at most ``size`` bits reach the driver.
    """
    place = F.col(column) + 1
    buckets = members.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    packed = np.zeros(-(-size // _BUCKET_BITS) * _BUCKET_BITS // 8, dtype=np.uint8)
    for row in buckets.collect():
        start = (row["bucket"] - 1) * _BUCKET_BITS // 8
        packed[start : start + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return packed


def has_bit(packed: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (packed[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


_SLICE = 1 << 16


def pack_counts(cells: np.ndarray) -> pd.DataFrame:
    """``slice, offsets``: the cells (with repeats) that a task counted, in short rows. A cell
    that was counted more than twice is listed twice."""
    cells = np.sort(cells)
    keep = np.ones(len(cells), dtype=bool)
    keep[2:] = cells[2:] != cells[:-2]
    cells = cells[keep]
    at = np.flatnonzero(np.diff(cells // _SLICE, prepend=-1))
    parts = np.split((cells % _SLICE).astype(np.uint16), at[1:]) if len(at) else []
    return pd.DataFrame({"slice": cells[at] // _SLICE, "offsets": [p.tobytes() for p in parts]})


def counted_twice(packed: DataFrame, size: int) -> np.ndarray:
    """Which of ``size`` cells all tasks together counted at least twice, eight to a byte.

    Each slice of the cells is merged in one task, row by row, in memory that does not grow
    with the rows. At most ``size`` bits reach the driver, in one job.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, offsets in zip(batch["slice"], batch["offsets"]):
                seen = once.setdefault(place, np.zeros(_SLICE, dtype=np.uint8))
                offsets = np.frombuffer(offsets, dtype=np.uint16)
                seen[:] = np.minimum(seen + np.bincount(offsets, minlength=_SLICE), 2)
        yield pd.DataFrame({"slice": once.keys(), "bits": [np.packbits(s > 1, bitorder="little").tobytes() for s in once.values()]})

    bits = np.zeros(-(-size // _SLICE) * _SLICE // 8, dtype=np.uint8)
    for row in packed.repartition("slice").mapInPandas(merge, "slice long, bits binary").collect():
        start = row["slice"] * _SLICE // 8
        bits[start : start + _SLICE // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def pack_times(cells: np.ndarray, tags: np.ndarray | None = None) -> pd.DataFrame:
    """``slice, offsets, times``: the cells that a task counted and how often (255 at most).
    ``tags`` (bytes) tell apart what shares a cell; each offset is followed by its tag, all
    offsets first."""
    tagged = cells << 8 if tags is None else cells << 8 | tags
    tagged, times = np.unique(tagged, return_counts=True)
    cells, tags = tagged >> 8, tagged.astype(np.uint8)
    at = np.flatnonzero(np.diff(cells // _SLICE, prepend=-1))
    offsets, times = (cells % _SLICE).astype(np.uint16), np.minimum(times, 255).astype(np.uint8)
    ends = np.append(at[1:], len(cells))
    return pd.DataFrame({
        "slice": cells[at] // _SLICE,
        "offsets": [offsets[a:b].tobytes() + tags[a:b].tobytes() for a, b in zip(at, ends)],
        "times": [times[a:b].tobytes() for a, b in zip(at, ends)],
    })


def _merged_slice(place: int, offsets: list[bytes], times: list[bytes], above: int) -> tuple[int, bytes, bytes]:
    sizes = list(map(len, times))
    low = np.concatenate([np.frombuffer(o, dtype=np.uint16, count=n) for o, n in zip(offsets, sizes)])
    tags = np.concatenate([np.frombuffer(o, dtype=np.uint8, offset=2 * n) for o, n in zip(offsets, sizes)])
    tagged = low.astype(np.uint32) << 8 | tags
    order = np.argsort(tagged, kind="stable")
    tagged = tagged[order]
    first = np.flatnonzero(np.append(True, tagged[1:] != tagged[:-1]))
    counts = np.add.reduceat(np.frombuffer(b"".join(times), dtype=np.uint8)[order], first, dtype=np.int64)
    cells = (tagged[first] >> 8).astype(np.uint16)
    repeated = np.zeros(_SLICE, dtype=bool)
    repeated[cells[counts > 1]] = True
    mean = counts.sum() / max(len(counts), _SLICE)
    frequent = np.unique(cells[counts > above * max(1, mean)])
    return place, np.packbits(repeated, bitorder="little").tobytes(), frequent.tobytes()


def repeated_and_frequent(packed: DataFrame, size: int, folded: int, above: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``size`` cells hold something that all tasks together counted at least twice; and,
    folded into ``folded`` places, which hold something that stands out: over ``above`` times,
    and over ``above`` times the mean. What has different tags is counted apart, so cells fill
    with what repeats, not with all that was counted.

    A task merges one slice of the cells after the other. At most ``size`` bits reach the
    driver, in one job.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, offsets, times = None, [], []
        for batch in batches:
            done = []
            for row in zip(batch["slice"], batch["offsets"], batch["times"]):
                if row[0] != place:
                    if times:
                        done.append(_merged_slice(place, offsets, times, above))
                    place, offsets, times = row[0], [], []
                offsets.append(row[1])
                times.append(row[2])
            yield pd.DataFrame(done, columns=["slice", "bits", "frequent"])
        if times:
            yield pd.DataFrame([_merged_slice(place, offsets, times, above)], columns=["slice", "bits", "frequent"])

    bits = np.zeros(-(-size // _SLICE) * _SLICE // 8, dtype=np.uint8)
    frequent = np.zeros(folded // 8, dtype=np.uint8)
    slices = packed.repartition("slice").sortWithinPartitions("slice")
    for row in slices.mapInPandas(merge, "slice long, bits binary, frequent binary").collect():
        start = row["slice"] * _SLICE
        bits[start // 8 : (start + _SLICE) // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
        places = (start + np.frombuffer(row["frequent"], dtype=np.uint16).astype(np.int64)) % folded
        np.bitwise_or.at(frequent, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))
    return bits, frequent
