"""A ledger of quality rules: every rule is judged once and kept as one bit per document.

The ledger holds what was measured and the bits of the rules that failed. A policy is a set of bits,
so a new policy version, or the effect of dropping one rule, is read from the bits and never from the
texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import bound, read_table

WORD = r"([^\x20\x09-\x0D]+)"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Rule -> condition under which a document fails it. A rule's bit is its place in this list: append only.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 15 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
}
BASE = ("too_few_words", "repeated_phrases")
POLICIES = {1: BASE, 2: tuple(RULES)}


def bits(rules: tuple[str, ...]) -> int:
    """The mask of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hash. Sorting them with their places puts equal ones side by side,
    so the work grows as n log n with the text.
    """

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bound(placed, lambda p: bound(F.sort_array(repeated(p)), covered))

    def repeated(placed: Column) -> Column:
        same = F.filter(
            placed, lambda x, k: (x["h"] == F.get(placed, k - 1)["h"]) | (x["h"] == F.get(placed, k + 1)["h"])
        )
        return F.transform(same, lambda x: x["i"])

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    whole = F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return bound(whole, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), count(h)).otherwise(F.lit(0)))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measurements of every whole text and the bits of the rules that it fails.

    One row per input row: doc_id, the measures, n_lines and ``failures``. A null or empty text has no
    words or lines and fails ``too_few_words`` alone; a null ``doc_id`` stays null.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    of_words = bound(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(1)),
        lambda words: F.struct(F.size(words).alias("n"), repeat_words(words).alias("repeated")),
    )
    of_lines = bound(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    measured = docs.select(
        "doc_id",
        of_words.alias("words"),
        of_lines.alias("lines"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
    ).select(
        "doc_id",
        F.col("words.n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"),
        F.col("lines.n").cast("long").alias("n_lines"),
    )
    failures = F.lit(0).cast("long")
    for bit, fails in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(fails(), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failures", failures)


def fails_any(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails one of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(bits(rules)).cast("long")) != 0


def ablations(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects.

    Documents are first counted per bit pattern, so at most 2 ** (number of rules) rows are compared.
    """
    policy = F.lit(bits(POLICIES[version])).cast("long")
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(policy).alias("failed")).agg(F.count("*").alias("n"))
    masks = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bits((r,))).cast("long").alias("bit")) for r in POLICIES[version]))
    return (
        patterns.select("failed", "n", F.inline(masks))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_rejected_alone"),
        )
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base rules and of the newest policy."""
    ledger = quality_ledger(read_table(spark, source_dir, "documents"))
    kept = ~fails_any(BASE) & ~fails_any(POLICIES[max(POLICIES)])
    return ledger.select("doc_id", *MEASURES, fails_any(BASE).alias("base_failed"), kept.alias("kept"), "failures")
