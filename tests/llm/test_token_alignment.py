"""Alignment of two tokenizers against a plain comparison of byte ranges. All texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import token_alignment
from ledgerlens.llm.word_pieces import byte_alphabet

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def sample_texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("etaoinéß", k=rng.randint(1, 9))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(12)]
    odd = [None, "", " ", "a ", "  two  spaces\n\n  and lines\n", "\n", "x\n", "tab\t next\r\n line", "▁ is lost", "<|endoftext|></s> <s>",
           "😀 日本語 çà", "a\x1c b\x00 c\xa0 d", "don't  stop!!  ;\r", "word" * 3000, " " * 50 + "end"]
    return [*texts, *odd, texts[0]]


def ranges(ids, of):
    ends = np.cumsum([len(of[i]) for i in ids]).tolist()
    return list(zip(ids, [0, *ends], ends))


def expected(texts):
    """Per text its tokens, groups and links, from whole texts and all pairs of nearby tokens."""
    library, given = token_alignment.Tokenizers(A, B), Tokenizer.from_file(A)
    given.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_alphabet())}
    a_bytes = {i: bytes(byte_of[c] for c in t) for t, i in given.get_vocab().items() if t != "<|endoftext|>"}
    rows = []
    for text in texts:
        a = given.encode(" " + text, add_special_tokens=False).ids if text else []
        b = library.b.encode(text) if text else []
        if not text or not (" " + text).encode() == b"".join(a_bytes[i] for i in a) == b"".join(library.b_bytes[i] for i in b):
            rows.append((0, 0, 0, [], ""))
            continue
        a, b = ranges(a, a_bytes), ranges(b, library.b_bytes)
        links = [(x, y) for x, start, end in a for y, low, high in b if max(start, low) < min(end, high)]
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        inside = [[",".join(str(i) for i, start, end in side if low <= start and end <= high) for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(cuts), links, hashlib.sha256(";".join(map("|".join, inside)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block_bytes", [8 << 20, 500])
def test_alignment_equals_all_pairs_of_tokens(spark, block_bytes):
    texts = sample_texts()
    rows = expected(texts)
    held = Counter(link for *_, links, _ in rows for link in set(links))
    of_a = defaultdict(int)
    for (a, _), n in held.items():
        of_a[a] = max(of_a[a], n)
    # The last columns clash with names that the operator uses inside.
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, block int, link string")
    got = {r["doc_id"]: r for r in token_alignment.align_tokens(docs.repartition(3), A, B, block_bytes).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, n_groups, links, digest) in enumerate(rows):
        best, total = sum(held[x] == of_a[x[0]] for x in links), sum(held[x] for x in links)
        assert tuple(got[i])[1:] == (n_a, n_b, n_groups, len(links), best, total, digest), texts[i]


def test_words_and_whole_texts_align_alike():
    library, texts = token_alignment.Tokenizers(A, B), [t or "" for t in sample_texts()]
    by_word = token_alignment.aligned_block(library, 0, list(range(len(texts))), texts)
    library.parts = token_alignment.WHOLE
    whole = token_alignment.aligned_block(library, 0, list(range(len(texts))), texts)
    compared = ["doc_id", *token_alignment.COUNTS, "groups_sha256"]
    assert by_word.select(compared).equals(whole.select(compared))


def test_groups_of_intervals_without_shared_ends():
    a, b = np.array([2, 4, 6, 9, 12]), np.array([1, 3, 6, 7, 8, 12])
    assert token_alignment.shared_groups(a, b, np.array([0]), np.array([5])).tolist() == [0, 3]


def test_no_documents(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0
