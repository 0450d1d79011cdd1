"""How the tokens of two tokenizers correspond: a byte-level vocabulary (A) and a piece vocabulary (B).

Both cut a text into byte ranges. Where a token of A and a token of B end at the same byte, the text can
be cut for both, and the tokens between two such cuts form a group. Groups are found by divide and
conquer: look for a shared end near the middle of an interval by bisection, cut there and go on with
both halves. An interval without a shared end inside is a group.

Neither tokenizer has tokens that reach from a word into the space after it, so every word ends at a
shared cut and is aligned once per block of text, however often it occurs.

Tokens link where their byte ranges overlap. How many documents hold a link is counted over the whole
corpus and then summed up again for each document. Documents move as packed arrays, and each block asks
once for the counts of the links in it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import read_table, stored
from ledgerlens.llm.word_pieces import byte_alphabet

BLOCK_BYTES = 8 << 20
#: A word with the white space before it. A cut lies before a space or line end that follows a word.
WORD = re.compile(r"[ \n]\s*(?:\S+(?:[^\S \n]\s*)?)*")
WHOLE = re.compile(r"(?s).+")
WORDS_AT_ONCE = 1000
#: The word pattern that byte-level vocabularies share.
A_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "▁"
MARKS = ",|;"  # after an id: another of its side, B's side, or the next group
B_IDS = 32  # bits of a link's code that hold B's id

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = pa.schema([
    ("block", pa.int64()),
    ("doc_id", pa.int64()),
    *((name, pa.int64()) for name in COUNTS),
    ("groups_sha256", pa.string()),
    ("at", pa.large_binary()),  # of a document: its words; of a block: the links of its words, word by word
    ("times", pa.large_binary()),  # of a document: how often it has each; of a block: how many links each word has
    ("links", pa.large_binary()),  # of a block only: the codes of its links
    ("holders", pa.large_binary()),  # of a block only: how many of its documents hold each
])
ALIGNED_SQL = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "at binary, times binary, links binary, holders binary"
)
RESULT = pa.schema([
    ("doc_id", pa.int64()),
    *((name, pa.int64()) for name in (*COUNTS, "n_best", "count_sum")),
    ("groups_sha256", pa.string()),
])
RESULT_SQL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def shared_groups(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The A tokens at which groups start, in order.

    ``low`` and ``high`` bound intervals of A tokens whose last token ends where one of B does. All
    intervals are halved at the same time, so a level of the recursion is a few array operations.
    """
    starts = []
    tried = np.zeros(len(low), np.int64)
    while len(low):
        inside = high - low - 1  # ends that may be shared, besides the last
        done = tried >= inside
        starts.append(low[done])
        low, high, tried = low[~done], high[~done], tried[~done]
        # From the middle outwards: 0, +1, -1, +2, ...
        middle = low + (high - low - 2) // 2 + np.where(tried % 2, 1, -1) * ((tried + 1) // 2)
        end = a_ends[middle]
        shared = b_ends[np.searchsorted(b_ends, end)] == end
        cut, rest = middle[shared] + 1, ~shared
        low, high, tried = (
            np.concatenate(parts)
            for parts in (
                (low[shared], cut, low[rest]),
                (cut, high[shared], high[rest]),
                (np.zeros(2 * len(cut), np.int64), tried[rest] + 1),
            )
        )
    return np.sort(np.concatenate([np.zeros(0, np.int64), *starts]))


def sums(values: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` that end before each of ``stops``."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[np.concatenate(([0], stops))])


class Tokenizers:
    """Both tokenizers and the bytes behind each of their ids."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        model = json.loads(Tokenizer.from_file(a_path).to_str())
        vocab, merges = model["model"]["vocab"], model["model"]["merges"]
        # A token's place among the merges is its rank. Special tokens are not in it, so their strings are plain text.
        tokens = [*byte_of, *("".join(pair) for pair in merges)]
        self.a_ids = np.array([vocab[t] for t in tokens], np.int64)
        self.a_bytes = [bytes(byte_of[c] for c in t) for t in tokens]
        self.a = Encoding("a", pat_str=A_WORD, mergeable_ranks={t: i for i, t in enumerate(self.a_bytes)}, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self.marked = [f"{i}{mark}" for i in range(max(self.a_ids.max() + 1, len(pieces))) for mark in MARKS]
        splits = model["pre_tokenizer"] or {}
        if splits.get("type") != "ByteLevel" or not splits.get("use_regex", True):
            raise ValueError(f"{a_path} is not a byte-level vocabulary with its usual word pattern")
        self.parts = WHOLE if any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces) else WORD

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ranks and ids of a stretch of text that starts with white space, or None if one can't give it back."""
        a = self.a.encode_to_numpy(text, disallowed_special=())
        if self.parts is WHOLE:  # B puts a space before the text by itself
            b = self.b.encode_as_numpy(text[1:])
        else:  # after a line end, which is a token of its own, B reads words as it does inside a text
            b = self.b.encode_as_numpy("\n" + text)[2:]
        joined = (b"".join([of[i] for i in ids.tolist()]) for of, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        raw = text.encode()
        return (a, b) if all(x == raw for x in joined) else None

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ranks of A and ids of B, and each word's length in bytes. A word that is not given back has none."""
        found, sizes = [], np.array([len(w.encode()) for w in words], np.int64)
        # Words of one stretch keep their tokens, unless white space ends a word or the stretch is a whole text.
        alone = [self.parts is WHOLE or w[-1].isspace() for w in words]
        start = 0
        while start < len(words):
            stop = start + 1
            while not alone[start] and stop < min(len(words), start + WORDS_AT_ONCE) and not alone[stop]:
                stop += 1
            ids = self.encode("".join(words[start:stop]))
            if ids is None and stop > start + 1:
                alone[start:stop] = [True] * (stop - start)
                continue
            if ids is None:
                sizes[start] = 0
            else:
                found.append(ids)
            start = stop
        none = np.zeros(0, np.int64)
        a, b = (np.concatenate([none, *side]).astype(np.int64) for side in (zip(*found) if found else ((), ())))
        return a, b, sizes


class Words:
    """Distinct words with their tokens, groups and links."""

    def __init__(self, tokenizers: Tokenizers, words: list[str]):
        a, b, sizes = tokenizers.encode_words(words)
        self.whole = sizes > 0
        a_sizes, b_sizes = (np.array([len(x) for x in of], np.int64) for of in (tokenizers.a_bytes, tokenizers.b_bytes))
        a_ends, b_ends, word_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b]), np.cumsum(sizes)
        a = tokenizers.a_ids[a]
        a_stops, b_stops = (np.searchsorted(ends, word_ends, "right") for ends in (a_ends, b_ends))
        self.n_a, self.n_b = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
        first = shared_groups(a_ends, b_ends, (a_stops - self.n_a)[self.whole], a_stops[self.whole])
        self.n_groups = np.diff(np.searchsorted(first, a_stops), prepend=0)

        ends = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]  # one overlap of two tokens ends at each
        links = a[np.searchsorted(a_ends, ends)] << B_IDS | b[np.searchsorted(b_ends, ends)]
        self.n_links = np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0)
        self.links, self.link_at = np.unique(links, return_inverse=True)
        self.groups = self._written(tokenizers.marked, a, b, a_ends, b_ends, first)

    def _written(self, marked, a_ids, b_ids, a_ends, b_ends, first) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2,b3``."""
        if not len(first):
            return [""] * len(self.n_a)
        last = np.append(first[1:], len(a_ids)) - 1
        b_last = np.searchsorted(b_ends, a_ends[last])
        b_first = np.concatenate(([0], b_last[:-1] + 1))
        a_group, b_group = np.repeat(np.arange(len(first)), last - first + 1), np.repeat(np.arange(len(first)), b_last - b_first + 1)
        ids, marks = np.empty(len(a_ids) + len(b_ids), np.int64), np.zeros(len(a_ids) + len(b_ids), np.int64)
        ids[np.arange(len(a_ids)) + b_first[a_group]] = a_ids
        ids[np.arange(len(b_ids)) + last[b_group] + 1] = b_ids
        marks[last + b_first], marks[last + b_last + 1] = 1, 2
        written = [marked[i] for i in (ids * len(MARKS) + marks).tolist()]
        stops = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(written[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]


class Once:
    """Distinct numbers below ``size`` and how often each occurs, for many small arrays, without sorting."""

    def __init__(self, size: int):
        self.place = np.zeros(size, np.int64)

    def __call__(self, numbers: np.ndarray, times: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        order = np.arange(len(numbers))
        self.place[numbers] = order
        distinct = numbers[self.place[numbers] == order]
        if not times:
            return distinct, None
        self.place[distinct] = np.arange(len(distinct))
        return distinct, np.bincount(self.place[numbers], minlength=len(distinct))


def aligned_block(tokenizers: Tokenizers, block: int, ids: list[int], texts: list[str]) -> pa.RecordBatch:
    """A row for each document and one for the block."""
    found = [tokenizers.parts.findall(" " + text) if text else [] for text in texts]
    stops = np.cumsum([len(words) for words in found])[:-1]
    coded = pa.array(chain.from_iterable(found), pa.large_string()).dictionary_encode()
    del found
    words = Words(tokenizers, coded.dictionary.to_pylist())
    at = np.split(coded.indices.to_numpy(), stops)
    at = [a if words.whole[a].all() else a[:0] for a in at]

    rows = {name: [int(getattr(words, name)[a].sum()) for a in at] for name in COUNTS}
    joined = (";".join([words.groups[i] for i in a.tolist()]) for a in at)
    digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in joined]
    once, starts = Once(len(words.groups)), np.cumsum(words.n_links) - words.n_links
    distinct = [once(a, times=True) for a in at]

    once, holders = Once(len(words.links)), np.zeros(len(words.links), np.int64)
    for held, _ in distinct:
        holders[once(words.link_at[spread(starts[held], words.n_links[held])])[0]] += 1

    columns = [
        [block] * (len(ids) + 1),
        [*ids, None],
        *([*rows[name], None] for name in COUNTS),
        [*digests, None],
        [*(held.astype(np.int32).tobytes() for held, _ in distinct), words.link_at.astype(np.int32).tobytes()],
        [*(times.astype(np.int32).tobytes() for _, times in distinct), words.n_links.astype(np.int32).tobytes()],
        [None] * len(ids) + [words.links.tobytes()],
        [None] * len(ids) + [holders.tobytes()],
    ]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, ALIGNED.types)], schema=ALIGNED)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of stretches with these starts and lengths."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def aligned_blocks(docs: DataFrame, a_path: str, b_path: str, block_bytes: int) -> DataFrame:
    """The documents' rows and their blocks', see ALIGNED. A block has about ``block_bytes``, or one longer text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(a_path, b_path)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            part_of = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // block_bytes
            starts = np.flatnonzero(np.diff(part_of, prepend=-1)).tolist()
            for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(start, stop - start)
                yield aligned_block(tokenizers, block, part.column(0).to_pylist(), part.column(1).to_pylist())
                block += 1

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, ALIGNED_SQL)


def block_links(aligned: DataFrame) -> DataFrame:
    """``(block, at, link, holders)``: the links of each block in the block's own numbering."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, links, holders in zip(*(c.to_pylist() for c in batch.columns)):
                links, holders = np.frombuffer(links, np.int64), np.frombuffer(holders, np.int64)
                columns = np.full(len(links), block), np.arange(len(links)), links, holders
                yield pa.record_batch([pa.array(c) for c in columns], names=["block", "at", "link", "holders"])

    rows = aligned.where("links is not null").select("block", "links", "holders")
    return rows.mapInArrow(run, "block long, at long, link long, holders long")


def summed(aligned: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their links."""
    of_block = pc.is_valid(aligned["links"])
    docs, block = aligned.filter(pc.invert(of_block)), aligned.filter(of_block)
    link_at, n_links = (np.frombuffer(block[c][0].as_py(), np.int32) for c in ("at", "times"))
    order = np.argsort(counts["at"].to_numpy())
    stops = np.cumsum(n_links)
    totals = []
    for measure in ("best", "count"):
        of_word = sums(counts[measure].to_numpy()[order][link_at], stops)
        totals.append([
            int(of_word[np.frombuffer(at, np.int32)] @ np.frombuffer(times, np.int32).astype(np.int64))
            for at, times in zip(docs["at"].to_pylist(), docs["times"].to_pylist())
        ])
    found = [docs["doc_id"], *(docs[c] for c in COUNTS), *(pa.array(t, pa.int64()) for t in totals), docs["groups_sha256"]]
    return pa.table(found, names=RESULT.names).cast(RESULT)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs`` its tokens, groups and links between the tokenizers at ``a_path`` and ``b_path``.

    A is a ``tokenizers`` file with a byte-level vocabulary, B a ``sentencepiece`` model that puts a space
    before each text; A reads the text with that space. Special tokens inside texts are plain text.
    ``n_best`` counts the links that more documents hold than any other link of the same A id, ties
    included, and ``count_sum`` adds up how many documents hold each link. ``groups_sha256`` is taken over
    the groups' ids, written ``a1,a2|b1;a3|b2``.

    A text that is null or empty, or that one of the tokenizers can't give back byte by byte, has no
    tokens: all its figures are 0 and its digest is empty. Rows with the same text or doc_id are
    documents of their own. Other columns play no part.
    """
    aligned = stored(aligned_blocks(docs, a_path, b_path, block_bytes), "aligned-tokens")
    links = block_links(aligned)
    counts = links.where("holders > 0").groupBy("link").agg(F.sum("holders").alias("count"))
    counts = stored(counts.withColumn("a_id", F.shiftright("link", B_IDS)), "link-counts")
    highest = counts.groupBy("a_id").agg(F.max("count").alias("highest"))
    best = (F.col("count") == F.col("highest")).cast("long").alias("best")
    valued = counts.join(highest, "a_id").select("link", "count", best)
    of_blocks = links.select("block", "at", "link").join(valued, "link", "left")
    of_blocks = of_blocks.select("block", "at", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("best", "count")))
    return aligned.groupBy("block").cogroup(of_blocks.groupBy("block")).applyInArrow(summed, RESULT_SQL)


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's alignment between the vocabularies of TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, source_dir, "documents"), *paths)
