"""Token counts by byte-pair merging, without producing token ids.

A text starts as one symbol per character. A heap holds the adjacent pairs that the vocabulary can
merge and a linked list holds the symbols; the pair of lowest rank is merged until none is left.
The count is the number of initial symbols less the merges. Characters that the vocabulary lacks
count once per UTF-8 byte.

Merges never cross from a character into a following word-start mark, because no piece contains
such a step. So each word is counted by itself and repeated words come from a bounded cache.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.rows import map_texts, read_table

MARK = "▁"  # stands for a space inside pieces
CACHED_WORDS = 1 << 19
CACHED_LENGTH = 48
POSITIONS = 1 << 32  # a queued pair is one integer: rank * POSITIONS + position of its left symbol


class MergeCounter:
    """Counts the tokens of texts for a sentencepiece byte-pair model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
        order = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in ids}, reverse=True))}
        self.queued = {model.id_to_piece(i).replace(MARK, " "): order[model.get_score(i)] * POSITIONS for i in ids}
        if any(re.search("[^ ] ", piece) for piece in self.queued):
            self.words = re.compile(".+", re.DOTALL)
        elif any("\n" in piece for piece in self.queued):
            self.words = re.compile(" *[^ ]+| +")
        else:
            self.words = re.compile(" *[^ \n]+| +|\n")
        self.cached = lru_cache(CACHED_WORDS)(self.count_word)

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = self.words.findall(" " + text.replace(MARK, " "))
        if len(max(words, key=len)) <= CACHED_LENGTH:
            return sum(map(self.cached, words))
        return sum(self.cached(w) if len(w) <= CACHED_LENGTH else self.count_word(w) for w in words)

    def count_word(self, word: str) -> int:
        queued, n = self.queued.get, len(word)
        ends = list(range(1, n + 1))  # symbol i covers word[i:ends[i]] and ends where the next begins
        before = list(range(-1, n))
        pairs = [-1] * n  # the queue entry that holds now for each left symbol
        heap = []
        for i in range(n - 1):
            if (rank := queued(word[i : i + 2])) is not None:
                pairs[i] = rank + i
                heap.append(rank + i)
        heapify(heap)
        merges = 0
        while heap:
            pair = heappop(heap)
            left = pair % POSITIONS
            if pairs[left] != pair:
                continue  # one of the two symbols has changed since the pair was queued
            merges += 1
            right = ends[left]
            end = ends[left] = ends[right]
            before[end] = left
            pairs[right] = pairs[left] = -1
            if end < n and (rank := queued(word[left : ends[end]])) is not None:
                pairs[left] = rank + left
                heappush(heap, rank + left)
            previous = before[left]
            if previous >= 0:
                pairs[previous] = -1
                if (rank := queued(word[previous:end])) is not None:
                    pairs[previous] = rank + previous
                    heappush(heap, rank + previous)
        if merges == n - 1:
            return 1 if n > 1 or word in self.queued else len(word.encode("utf-8", "surrogatepass"))
        i = extra = 0
        while i < n:
            if ends[i] == i + 1 and word[i] not in self.queued:
                extra += len(word[i].encode("utf-8", "surrogatepass")) - 1
            i = ends[i]
        return n - merges + extra


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per input row, repeated rows included. A null or empty text has 0 bytes and 0 tokens; a
    null ``doc_id`` stays null. ``model_file`` must be readable on every executor.
    """

    def make():
        count = MergeCounter(model_file).count

        def rows(ids, texts):
            for doc_id, text in zip(ids, texts):
                n = count(text)
                yield doc_id, len(text.encode()), n, n > limit

        return rows

    return map_texts(docs, make, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k piece vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, source_dir, "documents"), model)
