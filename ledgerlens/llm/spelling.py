"""Groups words that differ by one letter, so that rare spellings lead to the common form.

One word contributes two disjoint chunks, its halves. An edit of one letter leaves one of them whole, and
the other word has it as a positional gram, shifted by at most one place. Endings that very many words share
would bring all of those together, so the half with the edit is halved again: one of its quarters is whole
too. A key is therefore a word without one of its quarters. Of all grams of the other word, only those are
built that lie where such a chunk can be. Pairs that share a key are verified by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import stored

MIN_LENGTH = 7
MIN_COUNT = 2
TIMES_AS_COMMON = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def long_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(doc_id, word)`` for every run of at least ``min_length`` Latin letters, A to Z in lower case.

    Null and empty texts have none. Rows that repeat count again.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    found = docs.select("doc_id", F.explode(runs).alias("word"))
    return found.select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def keys(word: Column, longer: int) -> list[Column]:
    """A word's four keys as they would be if it were ``longer`` letters shorter and the edit lay in the gap."""
    length = F.length(word) - longer
    half = F.shiftright(length, 1)
    cuts = [F.lit(0), F.shiftright(half, 1), half, half + F.shiftright(length - half, 1), length]
    return [
        F.xxhash64(length, F.lit(k), F.left(word, start), F.right(word, length - end))
        for k, (start, end) in enumerate(zip(cuts, cuts[1:]))
    ]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``, both ways, for words of ``(word, n)`` that are one edit apart."""
    word = F.col("word")
    chunks = words.select(word.alias("a"), F.col("n").alias("a_n"), F.explode(F.array(*keys(word, 0))).alias("key"))
    grams = F.explode(F.array(*keys(word, 0), *keys(word, 1))).alias("key")
    others = words.select(word.alias("b"), F.col("n").alias("b_n"), grams)
    found = chunks.join(others, "key").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    # Words of one length find each other both ways, others only from the shorter to the longer.
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return found.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words of ``(word, form)``: the end of each chain of forms.

    Each round doubles the steps taken. A form is TIMES_AS_COMMON as common as its word, so chains are
    short and never lead back.
    """
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        steps = stored(steps, "spelling-roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_variants(found: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Each distinct word with its common form: ``(word, form, root, n, n_near, form_n)``.

    ``found`` has a row per occurrence in its column ``word``; others play no part. Words are left out if
    they are null, shorter than ``min_length`` or seen less than ``min_count`` times. Words are near if one letter is
    inserted, deleted or replaced between them. ``form`` is the most frequent near word (ties: the first in
    code-point order) if it is at least TIMES_AS_COMMON times as frequent, else null. ``root`` follows
    forms to the last one and is the word itself if it has none.
    """
    counted = found.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(counted.where(F.col("n") >= min_count), "spelling-words")
    best = F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    joined = words.join(near, "word", "left")
    common = F.col("form_n") >= TIMES_AS_COMMON * F.col("n")
    judged = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), *(F.when(common, F.col(c)).alias(c) for c in ("form", "form_n"))
    )
    judged = stored(judged, "spelling-forms")
    rooted = judged.join(last_forms(judged.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
