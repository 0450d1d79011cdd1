"""Removal of long byte strings that occur more than once in a corpus, by suffix arrays.

Every window of ``length`` bytes has an anchor: the smallest hash among the short stretches inside it.
Equal windows have equal anchors, so text is cut into segments of windows with one anchor, and only
segments whose anchor occurs again can hold a repeat. Those are dealt to shards by anchor. Each shard
builds a suffix array and the common prefixes of neighbours; a window is repeated where a neighbour
shares ``length`` bytes. Anchors with more segments than a shard takes are spread over several. Such shards
also write their windows' digests in order, cut into ranges, and each range is merged over all shards of the
anchor by binary search.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from ledgerlens.llm.ngram_join import SPACE
from ledgerlens.llm.rows import Scratch, map_texts, read_table
from ledgerlens.llm.stretch_hash import HASHED_AT_ONCE, StretchHash

LENGTH = 400
LONGEST_SEGMENT = 4096  # windows; longer segments, as in periodic text, are cut
SHARD_BYTES = 1 << 20  # comparing suffixes takes over fifty times as much memory
SHARD_SEGMENTS = 5_000
SEPARATOR = 255  # occurs in no UTF-8 text
PASSAGE_WORDS = 51
CODE = 4  # letters that stand for a word where passages are compared by words
LETTERS = np.arange(48, 48 + 64, dtype=np.uint8)
WINDOW = np.dtype([("window", np.int64), ("digest", np.int64), ("at", np.int64)])
RUNS = ["anchor", "digest", "first", "stop"]


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """``(text, start, windows, anchor, digest, periodic)`` of the segments of all texts that have a window.

    A periodic segment holds its anchor more than once, so it may repeat itself.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashed, stretch = StretchHash(data), 2 * length // 5
    at = np.arange(len(data) - stretch + 1)
    width = length - stretch + 1
    stretches = hashed(at, at + stretch)
    anchors = smallest_in_windows(stretches, width)
    stops = np.cumsum([len(t) for t in texts])
    starts = np.append(0, stops[:-1])
    new = np.ones(len(anchors), bool)
    new[1:] = anchors[1:] != anchors[:-1]
    new[starts[starts < len(new)]] = True
    past = np.maximum(stops - length + 1, starts)  # windows from here on would leave the text
    new[past[past < len(new)]] = True
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(new)))
    pieces = -(-count // LONGEST_SEGMENT)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(begin, pieces) + within * LONGEST_SEGMENT
    count = np.minimum(np.repeat(count, pieces) - within * LONGEST_SEGMENT, LONGEST_SEGMENT)
    text = np.searchsorted(stops, begin, side="right")
    inside = begin < past[text]
    begin, count, text = begin[inside], count[inside], text[inside]
    digest = hashed(begin, begin + count + length - 1) + count.astype(np.uint64)
    ends = (begin + count + width - 1).tolist()
    times = [np.count_nonzero(stretches[a:b] == anchors[a]) for a, b in zip(begin.tolist(), ends)]
    periodic = np.array(times, np.int64) > 1
    return text, begin - starts[text], count, anchors[begin].view(np.int64), digest.view(np.int64), periodic


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All suffixes in order, by doubling the compared length.

    A suffix has the rank of its group's last place. Only groups of several suffixes are sorted
    again, by the rank of the suffix that starts where the compared part ends.
    """
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n].copy().view(">u8").ravel().astype(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    rank = np.full(n + 1, -1)
    places, compared = np.arange(n), 8
    while True:
        last = np.append(keys[1:] != keys[:-1], True)
        ends = places[np.flatnonzero(last)]
        sizes = np.diff(np.append(-1, np.flatnonzero(last)))
        rank[order[places]] = np.repeat(ends, sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        if not len(places):
            return order
        suffixes = order[places]
        keys = (rank[suffixes] << 32) + rank[np.minimum(suffixes + compared, n)] + 1
        by_key = np.argsort(keys)
        order[places], keys = suffixes[by_key], keys[by_key]
        compared *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """For each window start, the bytes shared with the suffix before it in ``order``, up to ``length``.

    A suffix shares at least one byte less than the suffix one place to its left did. All segments
    advance together, one place at a time.
    """
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    words = np.lib.stride_tricks.sliding_window_view(np.append(data, np.full(length + 8, SEPARATOR, np.uint8)), 8)
    words = words.copy().view("<u8").ravel()
    shared = np.zeros(len(data), np.int32)
    by_count = np.argsort(-counts, kind="stable")
    starts, counts = starts[by_count], counts[by_count]
    common = np.zeros(len(starts), np.int64)
    for step in range(int(counts[0]) if len(counts) else 0):
        active = int(np.searchsorted(-counts, -step))
        here = starts[:active] + step
        other = before[here]
        common = np.maximum(common[:active] - 1, 0)
        common[other < 0] = 0
        going = np.flatnonzero((other >= 0) & (common < length))
        while len(going):
            differ = words[here[going] + common[going]] ^ words[other[going] + common[going]]
            lowest = differ & (~differ + np.uint64(1))
            equal = np.where(differ == 0, 8, np.searchsorted(1 << np.arange(8, 64, 8, dtype=np.uint64), lowest, side="right"))
            common[going] += equal
            going = going[(equal == 8) & (common[going] < length)]
        shared[here] = np.minimum(common, length)
    return shared


def repeated_windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows of the segments occur more than once among them, as (segment, first, stop) runs."""
    data = np.frombuffer(bytes([SEPARATOR]).join([*pieces, b""]), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    starts, counts = np.cumsum(lengths + 1) - lengths - 1, lengths - length + 1
    order = suffix_array(data)
    again = common_prefixes(data, order, starts, counts, length) >= length
    in_order = again[order]
    again[order[:-1]] |= in_order[1:]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], again.astype(np.int8), [0]))))
    first, stop = edges[::2], edges[1::2]
    segment = np.searchsorted(starts, first, side="right") - 1
    return segment, first - starts[segment], stop - starts[segment]


def text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("key")


def find_segments(docs: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Segments whose anchor occurs more than once: key, start, windows, anchor, digest, and ``alike``:
    whether all segments of the anchor are equal."""

    def make():
        def rows(ids, texts):
            text, *columns = segments([t.encode() for t in texts], length)
            return zip((ids[i] for i in text.tolist()), *(c.tolist() for c in columns))

        return rows

    keyed = docs.select(text_key().alias("doc_id"), "text")
    found = map_texts(keyed, make, "key string, start long, windows long, anchor long, digest long, periodic boolean", HASHED_AT_ONCE)
    found = scratch.store(found, "segments")
    anchors = found.groupBy("anchor").agg(
        (F.min("digest") == F.max("digest")).alias("same"), F.count("*").alias("n"), F.max("periodic").alias("periodic")
    )
    again = anchors.where("n > 1 or periodic").select("anchor", (F.col("same") & (F.col("n") > 1)).alias("alike"), "n")
    # Anchors that occur once matter only in the periodic segments themselves.
    kept = found.join(again, "anchor").where("n > 1 or periodic").drop("n", "periodic")
    kept = scratch.store(kept.select("key", "start", "windows", "anchor", "digest", "alike"), "repeated-segments")
    scratch.remove("segments")
    return kept


def merge_shards(rows: pa.Table) -> pa.Table:
    """The windows of one range of digests that occur more than once, in whichever shards of the anchor."""
    shards = [np.frombuffer(w, WINDOW) for w in rows["windows"].to_pylist()]
    every = np.sort(np.concatenate([s["window"] for s in shards]))
    found = np.concatenate([
        s[np.searchsorted(every, s["window"], "right") - np.searchsorted(every, s["window"]) > 1] for s in shards
    ])
    columns = np.full(len(found), rows["anchor"][0].as_py()), found["digest"], found["at"], found["at"] + 1
    return pa.table([pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns], names=RUNS)


def compare_segments(docs: DataFrame, kinds: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Repeated windows of distinct segments: anchor, digest and a run from ``first`` to ``stop``.

    ``kinds`` has one place (key, start, windows) for each distinct anchor and digest.
    """
    shards = F.greatest(F.count("*") / SHARD_SEGMENTS, F.sum(F.col("windows") + length - 1) / SHARD_BYTES)
    sizes = kinds.groupBy("anchor").agg(F.ceil(shards).cast("int").alias("shards"))
    dealt = kinds.join(sizes, "anchor").withColumn("shard", F.pmod("digest", F.col("shards")).cast("int"))
    wanted = dealt.groupBy("key").agg(F.collect_list(F.struct("anchor", "shard", "shards", "digest", "start", "windows")).alias("wanted"))
    texts = docs.select(text_key(), F.col("text").cast("binary").alias("text")).dropDuplicates(["key"])
    place = texts.join(wanted, "key").select("text", F.explode("wanted").alias("w"))
    piece = F.substring("text", F.col("w.start").cast("int") + 1, (F.col("w.windows") + length - 1).cast("int"))
    pieces = place.select("w.anchor", "w.shard", "w.shards", "w.digest", piece.alias("piece"))
    names = [*RUNS, "range", "windows"]

    def search(rows: list[tuple]):
        """Runs of repeats; of anchors in several shards, also all windows, ordered and cut into ranges."""
        anchors, shards, digests, texts = zip(*rows)
        segment, first, stop = repeated_windows(list(texts), length)
        of_anchor, digests = np.array(anchors, np.int64), np.array(digests, np.int64)
        none = pa.nulls(len(first), pa.int64()), pa.nulls(len(first), pa.binary())
        yield pa.record_batch([of_anchor[segment], digests[segment], first, stop, *none], names=names)
        several = {(a, n) for a, n in zip(anchors, shards) if n > 1}
        for anchor, n in several:
            windows = []
            for k in (k for k, a in enumerate(anchors) if a == anchor):
                at = np.arange(len(texts[k]) - length + 1)
                found = np.empty(len(at), WINDOW)
                found["window"] = StretchHash(np.frombuffer(texts[k], np.uint8))(at, at + length).view(np.int64)
                found["digest"], found["at"] = digests[k], at
                windows.append(found)
            windows = np.concatenate(windows)
            windows = windows[np.argsort(windows["window"])]
            # As many ranges as shards, so a merge is about as large as a shard.
            bounds = np.linspace(-(2.0**63), 2.0**63, n + 1)[1:-1].astype(np.int64)
            parts = np.split(windows, np.searchsorted(windows["window"], bounds))
            zeros = [0] * n
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(
                    ([anchor] * n, zeros, zeros, zeros, range(n), [p.tobytes() for p in parts]), [pa.int64()] * 5 + [pa.binary()]
                )],
                names=names,
            )

    def run(batches):
        rows, size, group = [], 0, None
        for batch in batches:
            for anchor, shard, shards, digest, text in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD_BYTES and group != (anchor, shard):
                    yield from search(rows)
                    rows, size = [], 0
                group = (anchor, shard)
                rows.append((anchor, shards, digest, text))
                size += len(text)
        if rows:
            yield from search(rows)

    sharded = pieces.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    schema = "anchor long, digest long, first long, stop long, range long, windows binary"
    found = scratch.store(sharded.mapInArrow(run, schema), "repeated-windows")
    ranges = found.where("windows is not null").groupBy("anchor", "range")
    merged = ranges.applyInArrow(merge_shards, "anchor long, digest long, first long, stop long")
    return found.where("windows is null").select(RUNS).union(merged)


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """``(key, ranges)``: byte ranges (start, end) of each distinct text that occur elsewhere too."""
    scratch = Scratch(docs.sparkSession, "repeated-text")
    found = find_segments(docs, length, scratch)
    kinds = found.where("not alike").groupBy("anchor", "digest").agg(
        F.min(F.struct("key", "start", "windows")).alias("place"), F.count("*").alias("n")
    )
    kinds = scratch.store(kinds.select("anchor", "digest", "place.*", "n"), "distinct-segments")
    partly = compare_segments(docs, kinds.drop("n"), length, scratch)
    wholly = kinds.where("n > 1").select("anchor", "digest", F.lit(0).cast("long").alias("first"), F.col("windows").alias("stop"))
    runs = found.where("not alike").join(partly.union(wholly), ["anchor", "digest"]).select("key", "start", "first", "stop")
    runs = runs.union(found.where("alike").select("key", "start", F.lit(0).cast("long"), "windows"))
    ranges = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("stop") + length - 1).alias("end"))
    # Written before texts join them, so that the copies of one text can be split over several tasks there.
    done = scratch.store(runs.groupBy("key").agg(F.collect_set(ranges).alias("ranges")), "ranges")
    scratch.remove("repeated-segments", "distinct-segments", "repeated-windows")
    return done


def coded_words(texts: list[bytes]) -> list[bytes]:
    """CODE letters for each word of a text, whatever white space lies between the words."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACE[data])).astype(np.int8)))
    words = StretchHash(data)(edges[::2], edges[1::2])
    letters = LETTERS[(words[:, None] >> np.arange(0, 6 * CODE, 6, dtype=np.uint64)) & np.uint64(63)]
    stops = np.searchsorted(edges[::2], np.cumsum([len(t) + 1 for t in texts])).tolist()
    return [letters[start:stop].tobytes() for start, stop in zip([0, *stops], stops)]


def repeated_passages(docs: DataFrame, words: int) -> DataFrame:
    """``(key, ranges)`` as of ``repeated_ranges``, but ranges of the coded words of each text."""

    def make():
        return lambda keys, texts: zip(keys, (c.decode() for c in coded_words([t.encode() for t in texts])))

    scratch = Scratch(docs.sparkSession, "passages")
    # Written once, so that later steps read codes instead of making them again.
    coded = map_texts(docs.select(text_key().alias("doc_id"), "text"), make, "doc_id string, text string", HASHED_AT_ONCE)
    coded = scratch.store(coded, "words")
    ranges = repeated_ranges(coded.select("text"), CODE * words)
    of_texts = coded.select(F.col("doc_id").alias("of_text"), text_key()).distinct()
    found = scratch.store(of_texts.join(ranges, "key").select(F.col("of_text").alias("key"), "ranges"), "ranges")
    scratch.remove("words")
    return found


def cut(passages: bool):
    """A function of texts and ranges: each text without its ranges, and the number of maximal runs removed.

    Ranges of ``passages`` are ranges of coded words; white space before a passage goes with it, that after it stays.
    """

    def one(text, spans):
        runs = []
        for start, end in sorted((s["start"], s["end"]) for s in spans) if spans is not None else ():
            if runs and start <= runs[-1][1]:
                runs[-1][1] = max(end, runs[-1][1])
            else:
                runs.append([start, end])
        if passages and runs:
            words = [(0, 0), *(m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)), (len(text), len(text))]
            # From the end of the word before to that of the last word; there is one more word in front of the list.
            runs = [(words[-(-start // CODE)][1], words[end // CODE][1]) for start, end in runs]
        starts, ends = [a for a, _ in runs], [b for _, b in runs]
        return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])), len(runs)

    @F.pandas_udf(StructType().add("kept", BinaryType()).add("n_spans", LongType()))
    def cut_all(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(*x) for x in zip(texts, ranges)], columns=["kept", "n_spans"])

    return cut_all


def without_repeats(docs: DataFrame, words: int | None = None) -> DataFrame:
    """The row of ``docs`` as ``row`` and ``cut``: the text's remaining bytes and the number of removed runs.

    A byte goes if a string of LENGTH bytes around it starts anywhere else too, in the same text or in
    another row; rows with equal texts repeat each other. A null text counts as empty.

    With ``words``, passages of so many words go instead that occur more than once, however long their words
    are and whatever white space lies between them.
    """
    ranges = repeated_passages(docs, words) if words else repeated_ranges(docs, LENGTH)
    keyed = docs.select(F.struct("*").alias("row"), text_key())
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return keyed.join(ranges, "key", "left").select("row", cut(bool(words))(text, F.col("ranges")).alias("cut"))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once repeated strings of 400 bytes are removed.

    ``n_passages`` counts its passages of PASSAGE_WORDS words or more that occur elsewhere too, or more than once in it.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    passages = without_repeats(docs, PASSAGE_WORDS).select("row.doc_id", F.col("cut.n_spans").alias("n_passages"))
    passages = Scratch(spark, "passages").store(passages, "counts")
    n_bytes = F.octet_length(F.coalesce("row.text", F.lit(""))).cast("long")
    done = without_repeats(docs).select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("cut.kept")).alias("n_removed"),
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )
    return done.join(passages, "doc_id", "left")
