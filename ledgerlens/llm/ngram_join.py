"""Documents whose sets of five-word shingles are alike, found exactly.

1. Documents with the same set are one from here on.
2. Two sets can only be alike if they share one of their rarest shingles (a quarter of each set), so
   sets meet per such shingle. Those that share one stand in a shuffled chain, and every set is first
   tried against a few of its neighbours in these chains, which joins most groups of copies. A second
   turn does the same between the groups found so far.
3. What still lies in different groups is compared in tiles: sets that share a rare shingle, in blocks of
   bounded size where those are many. Hashed bitmaps bound their overlap from above, and only pairs that
   may pass leave a tile and are intersected as sorted arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_texts, read_table
from ledgerlens.llm.stretch_hash import HASHED_AT_ONCE, StretchHash, mixed
from ledgerlens.operators.components import components, regrouped
from ledgerlens.sources.storage import Scratch

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
WORDS = 5
COMMON = 0.0005  # share of documents from which on a shingle counts as common
COMMON_IN_BATCH = 2
SLOTS = 1 << 22
TRIED = 4
TILE_SHINGLES = 1 << 18  # of all sets in a block
PAIRS_AT_ONCE = 1 << 18
BITMAPS_AT_ONCE = 1 << 23  # bytes
TILE_COLUMNS = ["token", "low", "high", "block", "set_id", "n", "component", "bits"]


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of one to four words is one shingle."""
    part_of = np.cumsum([len(text) for text in texts]) // HASHED_AT_ONCE
    starts = np.flatnonzero(np.diff(part_of, prepend=-1)).tolist()
    return [found for start, stop in zip(starts, [*starts[1:], len(texts)]) for found in sets_at_once(texts[start:stop])]


def sets_at_once(texts: list[str]) -> list[np.ndarray]:
    coded = [text.encode() for text in texts]
    data = LOWER[np.frombuffer(b"\n".join([*coded, b""]), np.uint8)]
    space = SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
    words = StretchHash(data)(edges[::2], edges[1::2])
    ends = np.cumsum([len(c) + 1 for c in coded])
    stops = np.searchsorted(edges[::2], ends)
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    factors = mixed(np.arange(1, WORDS + 1, dtype=np.uint64))
    shingles = mixed(sum(padded[k : k + len(words)] * factors[k] for k in range(WORDS))).view(np.int64)
    sets, start = [], 0
    for stop in stops.tolist():
        if 0 < stop - start < WORDS:
            few = words[start:stop] * factors[: stop - start]
            sets.append(mixed(few.sum(dtype=np.uint64, keepdims=True) + np.uint64(stop - start)).view(np.int64))
        else:
            sets.append(np.unique(shingles[start : max(start, stop - WORDS + 1)]))
        start = stop
    return sets


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def bitmap(shingles: np.ndarray) -> bytes:
    """Hashed membership in four to eight bits per shingle."""
    bits = np.zeros(1 << max(6, int(4 * len(shingles) - 1).bit_length()), np.uint8)
    bits[shingles & (len(bits) - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def most_shared(n: int, x: np.ndarray, m: int, y: np.ndarray) -> int:
    """Upper bound of the overlap of two sets of n and m shingles with bitmaps of the same width.

    A bit that only one of two bitmaps has stands for at least one shingle that only that set has.
    """
    return min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))


def folded(bits: bytes, width: int) -> np.ndarray:
    """A bitmap at a smaller power-of-two width in bytes; hashes keep their low bits."""
    return np.bitwise_or.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width // 8), axis=0)


def may_link(n: np.ndarray, m: np.ndarray, shared: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (n + m - shared)


def common_shingles(docs: DataFrame) -> dict[int, int]:
    """Shingles that at least about COMMON of all documents hold, with their counts.

    At most (shingles per document / COMMON) entries, whatever the number of documents. They only
    set the order in which shingles count as rare; any order gives the same links.
    """

    def make():
        def rows(ids, texts):
            sets = shingle_sets(texts)
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= COMMON_IN_BATCH
            return zip(values[often].tolist(), counts[often].tolist())

        return rows

    counts = map_texts(docs, make, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    least = max(COMMON_IN_BATCH, int(COMMON * docs.count()))
    found = counts.where(F.col("n") >= least).toPandas()
    return dict(zip(found["shingle"].tolist(), found["n"].tolist()))


def describe(docs: DataFrame, percent: int) -> DataFrame:
    """Per document: its id, set size, set id, bitmap, and the rarest shingles that a partner must share."""
    common = common_shingles(docs)
    hashes = np.array(sorted(common), np.int64)
    broadcast = docs.sparkSession.sparkContext.broadcast((hashes, np.array([common[h] for h in hashes.tolist()])))

    def make():
        known, counts = broadcast.value

        def rarest(shingles: np.ndarray) -> np.ndarray:
            n = len(shingles)
            order = np.zeros(n, np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                order = np.where(known[at] == shingles, counts[at], 0)
            return shingles[np.lexsort((shingles, order))][: n - -(-percent * n // 100) + 1]

        def rows(ids, texts):
            for doc_id, shingles in zip(ids, shingle_sets(texts)):
                if len(shingles):
                    yield doc_id, len(shingles), set_id(shingles), bitmap(shingles), rarest(shingles).tobytes()
                else:
                    yield doc_id, 0, None, None, None

        return rows

    return map_texts(docs, make, "doc_id long, n long, set_id long, bits binary, rare binary")


def exploded(described: DataFrame) -> DataFrame:
    """One row (token, set_id, n) per set and rare shingle."""

    def run(batches):
        for batch in batches:
            rare = [np.frombuffer(b, np.int64) for b in batch.column(2).to_pylist()]
            times = [len(r) for r in rare]
            ids, sizes = (np.repeat(batch.column(i).to_numpy(), times) for i in (0, 1))
            yield pa.record_batch([pa.array(np.concatenate(rare)), pa.array(ids), pa.array(sizes)], names=["token", "set_id", "n"])

    sets = described.where("set_id is not null").select("set_id", "n", "rare").dropDuplicates(["set_id"])
    return sets.mapInArrow(run, "token long, set_id long, n long")


def exact_sets(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``(set_id, shingles)`` of the sets that pairs name, made again from a document of each.

    At most SLOTS numbers reach the driver. Documents that share a slot with a named one are read too, so a
    very large number of pairs only makes the filter weaker. Documents without an id are always read.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    slots = sets.join(ids, "set_id").where("doc_id is not null").select(F.pmod("doc_id", F.lit(SLOTS)).cast("int").alias("slot"))
    used = np.zeros(SLOTS, bool)
    used[slots.distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    broadcast = docs.sparkSession.sparkContext.broadcast(np.packbits(used))

    def make():
        named = np.unpackbits(broadcast.value).astype(bool)

        def rows(ids, texts):
            wanted = [text for i, text in zip(ids, texts) if i is None or named[i % SLOTS]]
            return ((set_id(s), s.tobytes()) for s in (shingle_sets(wanted) if wanted else ()) if len(s))

        return rows

    return map_texts(docs, make, "set_id long, shingles binary").dropDuplicates(["set_id"])


def linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int, scratch: Scratch, name: str) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are alike, by exact intersection."""

    def run(batches):
        for batch in batches:
            left, right = ([np.frombuffer(s, np.int64) for s in batch.column(i).to_pylist()] for i in (2, 3))
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
            sizes = (np.array([len(s) for s in side], np.int64) for side in (left, right))
            yield batch.select(["a", "b"]).filter(pa.array(may_link(*sizes, shared, percent)))

    pairs = scratch.store(pairs, f"{name}-pairs")
    named = scratch.store(exact_sets(pairs, sets, docs), f"{name}-sets")
    a, b = (named.select(F.col("set_id").alias(x), F.col("shingles").alias(f"in_{x}")) for x in "ab")
    both = pairs.join(b, "b").join(a, "a").select("a", "b", "in_a", "in_b")
    links = scratch.store(both.mapInArrow(run, "a long, b long"), f"{name}-links")
    scratch.remove(f"{name}-pairs", f"{name}-sets")
    return links


def bounded(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose bitmaps allow a link, with the bound of their overlap."""

    def run(batches):
        for batch in batches:
            n, m = (batch.column(i).to_numpy() for i in (2, 3))
            bounds = np.zeros(batch.num_rows, np.int64)
            for k, (x, y) in enumerate(zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())):
                width = min(len(x), len(y))
                bounds[k] = most_shared(n[k], folded(x, width), m[k], folded(y, width))
            found = pa.record_batch([*batch.columns[:2], pa.array(bounds)], names=["a", "b", "bound"])
            yield found.filter(pa.array(may_link(n, m, bounds, percent)))

    a, b = (bitmaps.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
    return both.mapInArrow(run, "a long, b long, bound long")


def beside(rows: DataFrame, percent: int) -> DataFrame:
    """Rows ``(token, set_id, n, component)`` whose token other sets have too, and ``before``.

    ``before`` is the set next to it in a shuffled order of the token's sets, null if that is in the same
    component or its size rules a link out. Sorting splits a token that very many sets have over several partitions. A partition's first
    and last row stay in any case, as their neighbours may lie in the next one.
    """

    def run(batches):
        part, done = None, 0  # rows from the last one written on; how many of them are written
        for batch in batches:
            part = pa.Table.from_batches([batch] if part is None else [*part.to_batches(), batch])
            if part.num_rows > done + 1:
                yield from chained(part, done, part.num_rows - 1)
                part, done = part.slice(part.num_rows - 2), 1
        if part is not None and part.num_rows:
            yield from chained(part, done, part.num_rows)

    def chained(part: pa.Table, start: int, stop: int):
        token, set_id, n, component = (part[c].to_numpy() for c in ("token", "set_id", "n", "component"))
        same = np.concatenate(([True], token[1:] == token[:-1], [True]))
        fits = may_link(n[1:], n[:-1], np.minimum(n[1:], n[:-1]), percent)
        joins = np.concatenate(([False], same[1:-1] & fits & (component[1:] != component[:-1])))
        before = pa.array(np.roll(set_id, 1), mask=~joins)
        kept = (same[:-1] | same[1:])[start:stop]
        yield from part.append_column("before", before).slice(start, stop - start).filter(pa.array(kept)).to_batches()

    order = ["token", F.xxhash64("token", "set_id")]
    dealt = rows.select("token", "set_id", "n", "component").repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.mapInArrow(run, "token long, set_id long, n long, component long, before long")


def likely_pairs(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of neighbours in the chains of ``beside`` that are worth an exact comparison.

    Each set tries its neighbours in TRIED chains picked at random, as far as the bitmaps allow. Near copies are
    neighbours in many chains, so most find each other, whatever the size of their group.
    """
    some = rows.where("before is not null").groupBy("set_id").agg(
        *(F.min_by("before", F.xxhash64("token", "set_id", F.lit(k))).alias(f"before_{k}") for k in range(TRIED))
    )
    tried = some.select(F.explode(F.array_distinct(F.array(*some.columns[1:]))).alias("a"), F.col("set_id").alias("b"))
    return bounded(tried, sets, percent).select("a", "b")


def still_apart(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with their components in ``groups``, without tokens that lie in one component."""
    grouped = rows.select("token", F.col("set_id").alias("node"), "n").join(groups, "node", "left")
    grouped = grouped.select("token", F.col("node").alias("set_id"), "n", F.coalesce("component", "node").alias("component"))
    spread = grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return grouped.join(spread.where("low != high").select("token"), "token", "left_semi")


def overlap_bounds(n: np.ndarray, bits: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``most_shared`` of many pairs of sets, which ``a`` and ``b`` name by their places in ``n`` and ``bits``."""
    lengths = np.array([len(x) for x in bits])
    widths = np.minimum(lengths[a], lengths[b])
    bounds = np.zeros(len(a), np.int64)
    for width in np.unique(widths).tolist():
        pairs, step = np.flatnonzero(widths == width), BITMAPS_AT_ONCE // width + 1
        for some in np.split(pairs, range(step, len(pairs), step)):
            used, at = np.unique(np.concatenate((a[some], b[some])), return_inverse=True)
            of_width = np.stack([folded(bits[k], width) for k in used.tolist()])
            x, y = of_width[at[: len(some)]], of_width[at[len(some) :]]
            only_x, only_y = (np.bitwise_count(z).sum(axis=1, dtype=np.int64) for z in (x & ~y, y & ~x))
            bounds[some] = np.minimum(n[a[some]] - only_x, n[b[some]] - only_y)
    return bounds


def compared(rows: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs within each tile of ``rows``, which are in order of tiles, whose bitmaps allow a link."""
    token, low, high, block, set_id, n, component = (rows[c].to_numpy() for c in TILE_COLUMNS[:-1])
    bits = rows["bits"].to_pylist()
    last = np.append((token[1:] != token[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]), True)
    stops = np.flatnonzero(last) + 1
    partners = np.repeat(stops, np.diff(np.append(0, stops))) - np.arange(len(token)) - 1
    part_of = np.cumsum(partners) // PAIRS_AT_ONCE
    starts = np.flatnonzero(np.diff(part_of, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(token)]):
        times = partners[start:stop]
        a = np.repeat(np.arange(start, stop), times)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times)
        # Sets of one block meet in the tile of that block alone.
        apart = (component[a] != component[b]) & ((low[a] == high[a]) | (block[a] != block[b]))
        fits = apart & may_link(n[a], n[b], np.minimum(n[a], n[b]), percent)
        a, b = a[fits], b[fits]
        near = may_link(n[a], n[b], overlap_bounds(n, bits, a, b), percent)
        a, b = a[near], b[near]
        a, b = np.where(set_id[a] < set_id[b], a, b), np.where(set_id[a] < set_id[b], b, a)
        yield pa.record_batch([pa.array(c) for c in (set_id[a], set_id[b], n[a], n[b])], names=["a", "b", "n_a", "n_b"])


def tile_pairs(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that share enough rare shingles and whose bitmaps allow a link.

    ``rows`` has token, set_id, n and component. The sets of a token are dealt to blocks of about TILE_SHINGLES
    shingles. A tile holds one or two blocks, so that its memory has a bound and the tiles of a token that very
    many sets have can lie in different tasks. Only pairs that may link are written.

    All sets order their shingles alike. If two of n and m shingles share at least s, the first n - s + k of the
    one and the first m - s + k of the other share at least k. The rows hold a quarter of each set, which for sets
    of equal size makes k a tenth of their size.
    """

    def run(batches):
        rest = None  # rows of a tile that may go on in the next batch
        for batch in batches:
            part = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            token, low, high = (part[c].to_numpy() for c in TILE_COLUMNS[:3])
            done = np.flatnonzero((token != token[-1:]) | (low != low[-1:]) | (high != high[-1:]))
            whole = int(done[-1]) + 1 if len(done) else 0
            if whole:
                yield from compared(part.slice(0, whole), percent)
            rest = part.slice(whole)
        if rest is not None and rest.num_rows:
            yield from compared(rest, percent)

    blocks = rows.groupBy("token").agg(F.ceil(F.sum("n") / TILE_SHINGLES).cast("int").alias("blocks"))
    dealt = rows.join(blocks, "token").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    dealt = dealt.join(sets.select("set_id", "bits"), "set_id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = dealt.select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    tile = TILE_COLUMNS[:3]
    tiles = tiles.select(TILE_COLUMNS).repartition(*tile).sortWithinPartitions(*tile)
    near = tiles.mapInArrow(run, "a long, b long, n_a long, n_b long")
    met = near.groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("met"))
    # What a set's rare part has beyond the shingles that the other may lack.
    shared = F.expr(f"({percent} * (n_a + n_b) + {99 + percent}) div {100 + percent}")
    spare = [shared - F.expr(f"({percent} * {n} + 99) div 100") + 1 for n in ("n_a", "n_b")]
    return met.where(F.col("met") >= F.least(*spare)).select("a", "b")


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the smallest doc_id reachable over links, one row per input row.

    Documents link when their shingle sets have a Jaccard similarity of at least ``percent``. A null or
    wordless text has no shingles and links with nothing; its component is its own id. A null ``doc_id``
    stays null and lends its component no name. Rows with the same text are linked, copies included.
    """
    scratch = Scratch(docs.sparkSession, "similar-documents")
    heads = scratch.store(describe(docs, percent), "heads")
    rows = exploded(heads).withColumn("component", F.col("set_id"))
    first = scratch.store(beside(rows, percent), "first-tokens")
    members = scratch.store(heads.select("doc_id", "n", "set_id"), "members")
    shared = heads.join(first.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id")
    sets = scratch.store(shared.agg(F.any_value("n").alias("n"), F.any_value("bits").alias("bits"), F.min("doc_id").alias("doc_id")), "sets")
    scratch.remove("heads")

    links = linked(likely_pairs(first, sets, percent), sets, docs, percent, scratch, "first")
    groups = scratch.store(components(links), "first-groups")
    second = scratch.store(beside(still_apart(first, groups), percent), "second-tokens")
    scratch.remove("first-tokens", "first-links")
    links = linked(likely_pairs(second, sets, percent), sets, docs, percent, scratch, "second")
    groups = scratch.store(regrouped(groups, links), "second-groups")
    last = scratch.store(still_apart(second, groups), "last-tokens")
    scratch.remove("second-tokens", "second-links", "first-groups")
    links = linked(tile_pairs(last, sets, percent), sets, docs, percent, scratch, "last")
    groups = scratch.store(regrouped(groups, links).withColumnRenamed("node", "set_id"), "groups")
    scratch.remove("last-tokens", "last-links", "second-groups", "sets")

    members = members.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("name"))
    names = scratch.store(names, "names")  # so that the join below can split a large group
    named = members.join(names, "component", "left")
    name: Column = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("name"))
    return named.select("doc_id", F.col("n").alias("n_shingles"), name.alias("component_id"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return similar_documents(read_table(spark, source_dir, "documents"))
