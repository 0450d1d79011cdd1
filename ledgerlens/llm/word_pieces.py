"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

Each leaf holds the rank of the merge between a symbol and its right neighbour, each inner node the
smaller of its children. The root gives the lowest rank in a word and the walk down prefers the left
child, so it ends at the leftmost such pair. A merge changes at most three leaves.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_texts, read_table

NO_MERGE = np.iinfo(np.int32).max
CACHED_WORDS = 1 << 19
CELLS_AT_ONCE = 1 << 20
CACHED_LENGTH = 48
FIRST_COMBINING = 0x300  # below it, composition changes nothing and letters map singly to lower case


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def latin_words() -> re.Pattern:
    """The vocabulary's word pattern for texts below the combining range, in plain ``re`` classes."""
    chars = [chr(c) for c in range(FIRST_COMBINING)]
    letters = re.escape("".join(c for c in chars if unicodedata.category(c)[0] == "L"))
    numbers = re.escape("".join(c for c in chars if unicodedata.category(c)[0] == "N"))
    spaces = "\t-\r \x85\xa0"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{spaces}{letters}{numbers}]+")


class PairRanks:
    """Rank and merged id for pairs of ids, looked up many at a time."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]):
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, NO_MERGE).astype(np.int32)
        self.merged = np.append(np.array([vocab[a + b] for a, b in merges])[order], 0).astype(np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, keys)
        at[(self.keys[at] != keys) | (right < 0)] = len(self.keys) - 1
        return self.ranks[at], self.merged[at]


def merge_words(symbols: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply all merges to many words at once, each with a segment tree of its own.

    ``symbols`` has a row of ids per word, padded with -1 at the end. In every step each word that
    still has a mergeable pair merges the one its root stands for. Returns the rows with -1 where a
    symbol was merged into another.
    """
    words, n = symbols.shape
    width = 1 << max(n - 2, 0).bit_length()
    symbols = np.pad(symbols, ((0, 0), (0, 1)), constant_values=-1)  # column n: no symbol
    tree = np.full((words, 2 * width), NO_MERGE, np.int32)
    merged = np.zeros((words, width + 1), np.int32)
    tree[:, width : width + n - 1], merged[:, : n - 1] = pair_ranks(symbols[:, : n - 1], symbols[:, 1:n])
    for node in range(width - 1, 0, -1):
        np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
    after = np.tile(np.minimum(np.arange(1, n + 2), n), (words, 1))
    before = np.tile(np.arange(-1, n), (words, 1))

    def put(rows, leaves, ranks):
        nodes = width + leaves
        tree[rows, nodes] = ranks
        for _ in range(width.bit_length() - 1):
            nodes = nodes >> 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])

    rows = np.arange(words)
    while len(rows := rows[tree[rows, 1] < NO_MERGE]):
        nodes = np.ones(len(rows), np.int64)
        for _ in range(width.bit_length() - 1):
            nodes = 2 * nodes + (tree[rows, 2 * nodes] > tree[rows, 2 * nodes + 1])
        left = nodes - width
        right = after[rows, left]
        follower = after[rows, right]
        symbols[rows, left] = merged[rows, left]
        symbols[rows, right] = -1
        after[rows, left] = follower
        before[rows, follower] = left
        inner = right < width
        put(rows[inner], right[inner], NO_MERGE)
        ranks, merged[rows, left] = pair_ranks(symbols[rows, left], symbols[rows, follower])
        put(rows, left, ranks)
        previous = before[rows, left]
        inner = previous >= 0
        some, previous = rows[inner], previous[inner]
        ranks, merged[some, previous] = pair_ranks(symbols[some, previous], symbols[some, left[inner]])
        put(some, previous, ranks)
    return symbols[:, :n]


class WordPieces:
    """Encodes and decodes with a ``tokenizers`` file of lower-case, word-end byte-pair merges."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.pair_ranks = PairRanks(vocab, spec["model"]["merges"])
        letters = byte_alphabet()
        self.inner_ids = np.array([vocab[c] for c in letters], np.int32)
        self.last_ids = np.array([vocab[c + spec["model"]["end_of_word_suffix"]] for c in letters], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: token for token, i in (vocab | self.special).items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.byte_of = {c: b for b, c in enumerate(letters)}
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.beyond_latin = re.compile(f"[^\0-{chr(FIRST_COMBINING - 1)}]")
        self.latin_words = latin_words()
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        lower = text.lower()
        if not self.beyond_latin.search(lower):
            return self.latin_words.findall(lower)
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
        return [bytes(map(self.byte_of.__getitem__, word)).decode() for word, _ in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        Special tokens' strings inside a text become those tokens. Ids of short words are kept for
        later texts, up to CACHED_WORDS of them.
        """
        parts = []  # per text: lists of words, with special ids as bytes between them
        for text in texts:
            if "<|" in text:
                pieces = self.special_split.split(text)
                parts.append([self.words(p) if i % 2 == 0 else p for i, p in enumerate(pieces)])
            else:
                parts.append([self.words(text)])
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        known = self.known
        seen = set().union(*(words for part in parts for words in part[::2]))
        new = sorted(seen.difference(known), key=len)
        known.update(zip(new, self.encode_words(new)))
        out = []
        for part in parts:
            for i, words in enumerate(part):
                part[i] = b"".join(map(known.__getitem__, words)) if i % 2 == 0 else self.special[words].to_bytes(4, "little")
            out.append(part[0] if len(part) == 1 else b"".join(part))
        for word in reversed(new):
            if len(word) <= CACHED_LENGTH:
                break
            del known[word]
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of single words, merged in groups of similar length."""
        coded = [w.encode() for w in words]
        out = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(coded[i]))
        start = 0
        while start < len(order):
            longest = 1 << (len(coded[order[start]]) - 1).bit_length()
            end = start
            while end < len(order) and len(coded[order[end]]) <= longest and (end - start) * longest < CELLS_AT_ONCE:
                end += 1
            group = order[start:end]
            lengths = np.array([len(coded[i]) for i in group])
            n = int(lengths.max())
            inside = np.arange(n) < lengths[:, None]
            symbols = np.full((len(group), n), -1, np.int32)
            symbols[inside] = self.inner_ids[np.frombuffer(b"".join(coded[i] for i in group), np.uint8)]
            last = np.array([coded[i][-1] for i in group])
            symbols[np.arange(len(group)), lengths - 1] = self.last_ids[last]
            if n > 1:
                symbols = merge_words(symbols, self.pair_ranks)
            left = symbols >= 0
            ids = symbols[left].astype("<u4").tobytes()
            stops = (4 * np.cumsum(left.sum(1))).tolist()
            for i, a, b in zip(group, [0, *stops], stops):
                out[i] = ids[a:b]
            start = end
        return out

    def decode(self, ids: bytes) -> str:
        """The vocabulary names no decoder, so its tokens are joined by single spaces."""
        return " ".join(map(self.tokens.__getitem__, array("I", ids)))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text and decode it again; one row per input row with both results.

    ``ids`` holds little-endian unsigned 32-bit integers and ``decoded`` the text read back from
    them. A null or empty text gives no ids and an empty text; a null ``doc_id`` stays null.
    """

    def make():
        pieces = WordPieces(tokenizer_file)

        def rows(doc_ids, texts):
            for doc_id, ids in zip(doc_ids, pieces.encode(texts)):
                yield doc_id, len(ids) // 4, ids, pieces.decode(ids)

        return rows

    return map_texts(docs, make, "doc_id long, n_tokens long, ids binary, decoded string")


def document_encoding_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's ids and decoded text under the 49k word vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_and_decode(read_table(spark, source_dir, "documents"), tokenizer)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
