"""Links that are easy to lose or to invent. All texts are made up."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import ngram_join
from ledgerlens.llm.stretch_hash import StretchHash


def thue_morse(n, first, second):
    return "".join(second if bin(i).count("1") % 2 else first for i in range(n))


def test_periodic_words_do_not_collide():
    words = [thue_morse(4096, *pair) for pair in ("ab", "ba")]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    a, b = StretchHash(data)(np.array([0, 4096]), np.array([4096, 8192]))
    assert a != b


def test_a_text_without_id_links_its_neighbours(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[k : k + 150]) for k in (0, 15, 30)]  # the outer two share too little
    rows = [(1, texts[0]), (None, texts[1]), (3, texts[2]), (4, thue_morse(4096, "a", "b")), (5, thue_morse(4096, "b", "a"))]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, None: 1, 3: 1, 4: 4, 5: 5}


def test_hashing_many_texts_takes_little_memory():
    texts = [" ".join(f"w{i * k}" for i in range(300)) for k in range(1, 700)]  # about 1 MB
    ngram_join.shingle_sets(texts)
    tracemalloc.start()
    sets = ngram_join.shingle_sets(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(s) for s in sets] == [296] * len(texts)
    assert peak < 40 << 20


def test_only_pairs_that_may_link_leave_a_tile(spark, monkeypatch):
    """A hundred sets share a token; every tenth is like the one before it. No other pair is written."""
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(-(2**62), 2**62, 100)) for _ in range(100)]
    for k in range(9, 100, 10):
        sets[k] = np.append(sets[k - 1][1:], 2**62 + k)
    rows = [(1, k, 100, k, ngram_join.bitmap(s)) for k, s in enumerate(sets)]
    # Pairs of nearly equal sets must share a tenth of their rare shingles.
    rows = [(token, *row[1:]) for row in rows for token in range(20)]
    table = spark.createDataFrame(rows, "token long, set_id long, n long, component long, bits binary")
    bitmaps = table.select("set_id", "bits").where("token = 0").distinct()
    for shingles in (1 << 18, 1000):  # one block, ten blocks
        monkeypatch.setattr(ngram_join, "TILE_SHINGLES", shingles)
        found = ngram_join.tile_pairs(table.drop("bits"), bitmaps, 75)
        assert {(r["a"], r["b"]) for r in found.collect()} == {(k - 1, k) for k in range(9, 100, 10)}
    one_group = table.drop("bits").withColumn("component", F.lit(0).cast("long"))
    assert ngram_join.tile_pairs(one_group, bitmaps, 75).isEmpty()
