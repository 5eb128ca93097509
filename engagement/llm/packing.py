"""Packing token pieces into few sequences of one capacity.

Only the number of pieces of each length, at most one value per token of capacity, reaches
the driver. There, large lengths are rounded up within groups of equal cardinality, which
leaves few sizes; good configurations of those sizes are chosen one after another; the actual
lengths take the places of the rounded ones; and small lengths go where they fit best. The
plan says which ranks of each length go where, and the pieces find their places by a join.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.functions.storage import cut_lineage
from engagement.llm.positions import running_total
from engagement.llm.tokens import token_pieces, tokenizer_definition

CAPACITY = 4096
#: Groups of large lengths, and the share of the capacity up to which a length is small.
GROUPS = 24
SMALL = 1 / 3

#: A run of equal sequences: the lengths in each, and how many there are.
Run = tuple[tuple[int, ...], int]


def group_lengths(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths in descending order, cut into groups of equal cardinality: lists of [length, n]."""
    total, out, room = sum(counts.values()), [], 0
    share = max(1, -(-total // groups))
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append([])
                room = share
            taken = min(left, room)
            out[-1].append([length, taken])
            left, room = left - taken, room - taken
    return out


def fullest(sizes: list[int], left: list[int], room: int) -> dict[int, int]:
    """How many of each size to take (no more than are left) to fill ``room`` best."""
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for size, n in zip(sizes, left):
        steps.append(reached)
        for _ in range(min(n, room // size)):
            grown = reached | (reached << size) & mask
            if grown == reached:
                break
            reached = grown
    total, taken = reached.bit_length() - 1, {}
    for k in range(len(sizes) - 1, -1, -1):
        while not steps[k] >> total & 1:
            total -= sizes[k]
            taken[k] = taken.get(k, 0) + 1
    return taken


def place_large(counts: dict[int, int], capacity: int, groups: int) -> list[Run]:
    """Configurations of rounded sizes, each repeated as often as its groups last, with the
    actual lengths put in."""
    grouped = group_lengths(counts, groups)
    merged: dict[int, list[list[int]]] = defaultdict(list)
    for group in grouped:
        merged[group[0][0]].extend(group)
    sizes = sorted(merged, reverse=True)
    left = [sum(n for _, n in merged[s]) for s in sizes]
    runs: list[Run] = []
    for first, size in enumerate(sizes):
        while left[first]:
            left[first] -= 1
            taken = fullest(sizes, left, capacity - size)
            left[first] += 1
            taken[first] = taken.get(first, 0) + 1
            times = min(left[k] // n for k, n in taken.items())
            slots = []
            for k, n in taken.items():
                left[k] -= n * times
                slots += [_take(merged[sizes[k]], times) for _ in range(n)]
            runs += _align(slots)
    return runs


def _take(group: list[list[int]], n: int) -> list[list[int]]:
    """Remove the next ``n`` pieces of a group: lists of [length, n]."""
    out = []
    while n:
        length, there = group[0]
        taken = min(n, there)
        out.append([length, taken])
        n -= taken
        if taken == there:
            group.pop(0)
        else:
            group[0][1] -= taken
    return out


def _align(slots: list[list[list[int]]]) -> list[Run]:
    """Sequences whose slots change length at different places, cut into equal runs."""
    runs = []
    while slots[0]:
        n = min(slot[0][1] for slot in slots)
        runs.append((tuple(slot[0][0] for slot in slots), n))
        for slot in slots:
            slot[0][1] -= n
            if not slot[0][1]:
                slot.pop(0)
    return runs


def place_small(runs: list[Run], counts: dict[int, int], capacity: int) -> list[Run]:
    """Put small lengths, the largest first, where they leave the least room."""
    open_runs: dict[int, list[Run]] = defaultdict(list)
    for lengths, n in runs:
        open_runs[capacity - sum(lengths)].append((lengths, n))
    for length in sorted(counts, reverse=True):
        left = counts[length]
        rooms = [room for room, held in open_runs.items() if held and room >= length]
        rooms.sort()
        while left:
            while rooms and not open_runs[rooms[0]]:
                heappop(rooms)
            if not rooms:
                opened = max(1, left // (capacity // length))
                open_runs[capacity].append(((), opened))
                heappush(rooms, capacity)
            room = rooms[0]
            lengths, n = open_runs[room].pop()
            taken = min(n, left)
            left -= taken
            if n > taken:
                open_runs[room].append((lengths, n - taken))
            open_runs[room - length].append(((*lengths, length), taken))
            if room - length >= length:
                heappush(rooms, room - length)
    return [run for held in open_runs.values() for run in held if run[0]]


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> pd.DataFrame:
    """``length, from_rank, to_rank, sequence, offset``: pieces of a length with ranks in
    [from_rank, to_rank) go to as many successive sequences, at one offset."""
    small = int(capacity * SMALL)
    runs = place_large({k: n for k, n in counts.items() if k > small}, capacity, groups)
    runs = place_small(runs, {k: n for k, n in counts.items() if k <= small}, capacity)
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, n in runs:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], used[length] + n, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return pd.DataFrame(rows, columns=["length", "from_rank", "to_rank", "sequence", "offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (``doc_id, piece, start, length, ids_crc32``; lengths from 1 to ``capacity``)
    with ``sequence_id`` and ``offset``. Equal pieces take places of their own."""
    spark = pieces.sparkSession
    pieces = cut_lineage(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(counts, capacity)
    places = spark.createDataFrame(plan, "_length long, _from long, _to long, _sequence long, _offset long")
    ranked = running_total(pieces, "length", F.lit(1), F.xxhash64("doc_id", "piece", "ids_crc32"), "_rank")
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(F.broadcast(places), fits).select(
        *pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), F.col("_offset").alias("offset")
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_pieces(token_pieces(docs, tokenizer_definition(), CAPACITY))
