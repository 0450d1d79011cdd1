"""Packing token sequences with as little padding as possible.

Pieces are packed by length alone, so the plan works on a count per length: at most ``capacity``
numbers, whatever the corpus size. For each length, from the longest down, hash lookups find one,
two or three other lengths that fill the gap exactly, and as many such sequences are made as the
counts allow. What no exact combination can take goes best-fit into the smallest gap that holds it.

Every piece has a rank among the pieces of its length. The plan gives each range of ranks its place,
so pieces find theirs independently of each other.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_texts, read_table, stored
from ledgerlens.llm.word_pieces import WordPieces

END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank_in_task long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class ExactFills:
    """Finds lengths that together fill a gap, among those still available."""

    def __init__(self, left: np.ndarray):
        self.left = left
        self.pairs: dict[int, tuple[int, int] | None] = {}

    def free(self, *lengths: int) -> bool:
        return all(self.left[length] >= n for length, n in Counter(lengths).items())

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two available lengths with this sum, the first as long as possible.

        Counts only fall, so a sum without a pair stays without one.
        """
        known = self.pairs.get(total, ())
        if known is None or known and self.free(*known):
            return known
        there = self.left[: total + 1] > 0
        both = np.flatnonzero(there & there[::-1])
        found = next(((a, total - a) for a in map(int, both[::-1][:2]) if self.free(a, total - a)), None)
        self.pairs[total] = found
        return found

    def fill(self, gap: int, taken: int) -> tuple[int, ...] | None:
        """One, two or three available lengths with this sum, beside one piece of length ``taken``."""
        if self.free(gap, taken):
            return (gap,)
        if (pair := self.pair(gap)) and self.free(*pair, taken):
            return pair
        for first in map(int, np.flatnonzero(self.left[:gap])[::-1]):
            if (pair := self.pair(gap - first)) and self.free(first, *pair, taken):
                return (first, *pair)
        return None


def plan_sequences(counts: np.ndarray) -> list[tuple[list[tuple[int, int]], int]]:
    """Sequences for ``counts[length]`` pieces of each length; the last index is the capacity.

    Returns ``([(length, copies), ...], times)``: so many sequences with these pieces in this order.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    left[0] = 0
    plan = [([(capacity, 1)], int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    fills = ExactFills(left)
    for length in range(capacity - 1, 0, -1):
        while left[length] and (others := fills.fill(capacity - length, length)):
            pieces = Counter((length, *others))
            times = min(int(left[n]) // copies for n, copies in pieces.items())
            for n, copies in pieces.items():
                left[n] -= copies * times
            plan.append((sorted(pieces.items(), reverse=True), times))
    return plan + best_fit(left)


def best_fit(left: np.ndarray) -> list[tuple[list[tuple[int, int]], int]]:
    """Pack the remaining counts, longest first, each piece into the smallest gap that holds it."""
    capacity = len(left) - 1
    gaps: dict[int, list] = defaultdict(list)
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            gap = min((g for g, sequences in gaps.items() if g >= length and sequences), default=capacity)
            pieces, times = gaps[gap].pop() if gaps[gap] else ([], n)
            copies = min(n, gap // length)
            use = min(times, n // copies)
            gaps[gap - copies * length].append(([*pieces, (length, copies)], use))
            n -= use * copies
            if pieces and times > use:
                gaps[gap].append((pieces, times - use))
    return [sequence for sequences in gaps.values() for sequence in sequences]


def slots(plan: list[tuple[list[tuple[int, int]], int]]) -> np.ndarray:
    """Rows ``(length, first rank, copies, first sequence, offset)`` ordered by length and rank."""
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for pieces, times in plan:
        offset = 0
        for length, copies in pieces:
            rows.append((length, ranks[length], copies, sequence, offset))
            ranks[length] += copies * times
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Every document's ids and the end id, cut into pieces of at most ``capacity`` tokens."""

    def make():
        encode = WordPieces(tokenizer_file).encode
        task = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        end_id = END_ID.to_bytes(4, "little")

        def rows(doc_ids, texts):
            for doc_id, ids in zip(doc_ids, encode(texts)):
                ids += end_id
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    length = len(part) // 4
                    yield doc_id, piece, start // 4, length, zlib.crc32(part), task, seen[length]
                    seen[length] += 1

        return rows

    return map_texts(docs, make, PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, without gaps between pieces.

    One row per piece; only documents longer than ``capacity`` have more than one. A null or empty
    text is a piece with the end id alone. Repeated rows are packed once each; a null ``doc_id``
    stays null. An empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, capacity), "packing-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most capacity rows
        counts[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(slots(plan_sequences(counts)))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, copies, sequence, offset = places.value.T
        top = int((counts.max() + 1))
        keys = length * top + first
        for batch in batches:
            *kept, lengths, crc, ranks = batch.columns
            n, rank = lengths.to_numpy(), ranks.to_numpy()
            at = np.searchsorted(keys, n * top + rank, side="right") - 1
            row, within = np.divmod(rank - first[at], copies[at])
            columns = [*kept, lengths, crc, pa.array(sequence[at] + row), pa.array(offset[at] + within * n)]
            yield pa.record_batch(columns, names=[c.strip().split(" ")[0] for c in PACKED.split(",")])

    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank_in_task")).alias("rank")
    )
    return ranked.mapInArrow(place, PACKED)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the 49k word vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer)
