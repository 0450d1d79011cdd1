"""Toxicity scores from a weighted finite-state grammar over clauses.

Transducers for insults, threats, targets, negation and reported speech turn the words of a clause into
symbols. They are composed with one that reads these symbols to the clause's end and only then puts out
the weight of its abuse, under what the whole clause says: "you idiot" and "idiot, you" are insults with a
target, "not an idiot" is negated, "the word idiot" is reported. A threat counts in full only if it is
aimed at someone, as in "I will kill you" but not in "you kill time". How much each reading counts is
fitted to labels.

Insults differ by language and time, so words and word beginnings that mark toxic texts are learned
from labelled documents, beside a short list of common ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import bound, map_texts, read_table, stored

# Common words of English, German, French and Spanish for each symbol of the grammar.
INSULTS = "idiot moron stupid loser scum pathetic worthless disgusting idiota dummkopf abschaum imbécile estúpido".split()
THREATS = "kill murder strangle umbringen tuer matar".split()
TARGETS = "you your he she they du ihr er sie tu vous il elle ils tú usted él ella ellos".split()
OBJECTS = "him her them dich dir euch ihn te toi os".split()  # targets that a verb acts on, before or after it
NEGATIONS = "not never no isn't aren't won't nicht kein keine nie pas jamais ni nunca".split()
REPORTS = (
    "said says called quoted wrote word term sagte schrieb wort begriff dit écrit mot terme dijo escribió palabra término"
).split()

# What has been read of a clause, as bits of its state.
TARGET, THREAT, AIMED, NEGATED, REPORTED = 1, 2, 4, 8, 16
CONTEXT = {
    **dict.fromkeys(TARGETS, TARGET),
    **dict.fromkeys(OBJECTS, TARGET | AIMED),
    **dict.fromkeys(NEGATIONS, NEGATED),
    **dict.fromkeys(REPORTS, REPORTED),
}
READINGS = ("insult", "targeted_insult", "threat", "aimed_threat", "negated", "reported")
FEATURES = (*READINGS, "length")
# Intercept and a weight per feature, before any label is seen.
PRIOR = np.array([-4.0, 1.5, 4.0, 0.5, 4.5, 0.5, 0.5, 0.0])
LISTED_WEIGHT = 3.0

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_ENDS = ".!?;\n"
TOKEN = re.compile(WORD.pattern + f"|[{CLAUSE_ENDS}]")
SHORTEST, LONGEST = 3, 8  # lengths of learned word beginnings
REMEMBERED = 1 << 20
LABELLED_ROWS = 20_000


def readings(state: int) -> tuple[str, str]:
    """What the insults and the threats of a clause count as, once it is read to its end."""
    if state & REPORTED:
        return "reported", "reported"
    if state & NEGATED:
        return "negated", "negated"
    return ("targeted_insult" if state & TARGET else "insult"), ("aimed_threat" if state & AIMED else "threat")


def cues_of(word: str) -> list[str]:
    """The word itself, marked by a final blank, and its beginnings."""
    return [word + " ", *(word[:n] for n in range(SHORTEST, min(len(word), LONGEST + 1)))]


class Grammar:
    """Sums the abuse in a text per reading of its clauses, and measures the text's length, on log scales."""

    def __init__(self, cues: dict[str, float]):
        self.cues = {w + " ": LISTED_WEIGHT for w in (*INSULTS, *THREATS)} | cues
        self.harmless: set[str] = set()

    def weight(self, word: str) -> float:
        return max((self.cues.get(cue, 0.0) for cue in cues_of(word)), default=0.0)

    def abusive(self, words: set[str]) -> bool:
        new = words - self.harmless
        if any(self.weight(word) for word in new):
            return True
        if len(self.harmless) > REMEMBERED:
            self.harmless = set()
        self.harmless |= new
        return False

    def __call__(self, text: str) -> list[float]:
        text = text.lower()
        tokens = TOKEN.findall(text)
        sums = dict.fromkeys(READINGS, 0.0)
        if self.abusive(set(tokens)):
            state, insults, threats = 0, 0.0, 0.0
            for token in (*tokens, "."):
                if token in CLAUSE_ENDS:
                    if insults or threats:
                        for_insults, for_threats = readings(state)
                        sums[for_insults] += insults
                        sums[for_threats] += threats
                    state, insults, threats = 0, 0.0, 0.0
                elif seen := CONTEXT.get(token):
                    state |= seen | (AIMED if seen & TARGET and state & THREAT else 0)
                elif token not in self.harmless and (weight := self.weight(token)):
                    if token in THREATS:
                        state, threats = state | THREAT, threats + weight
                    else:
                        insults += weight
        return [math.log1p(total) for total in (*sums.values(), len(text) / 100)]


def count_cues(labelled: DataFrame) -> DataFrame:
    """Texts that hold each cue, per fold and label; ``labelled`` has doc_id = 2 * fold + label."""

    def make():
        def rows(groups, texts):
            counts: Counter = Counter()
            for group, text in zip(groups, texts):
                words = set(WORD.findall(text.lower()))
                counts.update((group, cue) for cue in {cue for word in words for cue in cues_of(word)})
            return ((group, cue, n) for (group, cue), n in counts.items())

        return rows

    counted = map_texts(labelled, make, "part long, cue string, n long")
    by_group = [F.sum(F.when(F.col("part") == g, F.col("n")).otherwise(0)).alias(f"n{g}") for g in range(4)]
    return counted.groupBy("cue").agg(*by_group).where("n1 + n3 >= 3")


def choose_cues(counts: np.ndarray, names: list[str], totals: np.ndarray, folds: tuple[int, ...]) -> dict[str, float]:
    """Cues that are surely commoner in toxic texts of these folds, weighted by their log-odds."""
    clean, toxic = (sum(counts[:, 2 * f + label] for f in folds) for label in (0, 1))
    n_clean, n_toxic = (sum(totals[2 * f + label] for f in folds) for label in (0, 1))
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    sure = odds - 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return {names[i]: float(odds[i]) for i in np.flatnonzero((toxic >= 5) & (sure > 1))}


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards PRIOR, which holds where labels say nothing."""
    x, theta = np.column_stack([np.ones(len(features)), features]), PRIOR.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ theta))
        slope = x.T @ (labels - p) - (theta - PRIOR)
        theta = theta + np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(theta)), slope)
    return theta


def one_window(text: Column) -> Column:
    """The smallest hash of three words in a row, which most near copies of a text share."""

    def smallest(words: Column) -> Column:
        return F.array_min(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))

    return bound(F.split(text, r"\s+"), smallest)


def fit(docs: DataFrame, labels: DataFrame, fold: Column, max_rows: int = LABELLED_ROWS) -> tuple[dict[str, float], np.ndarray]:
    """Learn cues and the weights of readings from at most about ``max_rows`` labelled documents.

    ``labels`` has (doc_id, toxic) and ``fold`` gives 0 or 1 from ``doc_id``. Documents outside both
    folds are not read. The readings' weights are fitted on each fold with the cues of the other, as if the
    texts were new. Texts that share their smallest three-word hash, as copies do, count once. Without labels the listed words and PRIOR hold.
    """
    usable = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = usable.withColumn("fold", fold).where("fold in (0, 1)")
    share = max_rows / max(max_rows, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    part = (2 * F.col("fold") + F.col("toxic")).cast("long")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(part.alias("doc_id"), "text")
    distinct = texts.where("text is not null").withColumn("window", one_window(F.col("text"))).dropDuplicates(["window"])
    labelled = stored(distinct.drop("window"), "labelled-texts")
    totals = np.zeros(4)
    for row in labelled.groupBy("doc_id").count().collect():
        totals[row["doc_id"]] = row["count"]
    counted = count_cues(labelled).toPandas()
    counts, names = counted[[f"n{g}" for g in range(4)]].to_numpy(float), counted["cue"].tolist()

    across = [choose_cues(counts, names, totals, (1 - f,)) for f in (0, 1)]

    def make():
        grammars = [Grammar(cues) for cues in across]
        return lambda groups, texts: ((g, *grammars[g // 2](text)) for g, text in zip(groups, texts))

    features = map_texts(labelled, make, "part long, " + ", ".join(f"{name} double" for name in FEATURES)).toPandas()
    weights = fit_weights(features[list(FEATURES)].to_numpy(float), features["part"].to_numpy() % 2)
    return choose_cues(counts, names, totals, (0, 1)), weights


def toxicity(spark: SparkSession, text: Column, cues: dict[str, float], weights: np.ndarray) -> Column:
    """The score of a text, from 0 to 1; a null text scores as an empty one."""
    learned = spark.sparkContext.broadcast(cues)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = Grammar(learned.value)
        for texts in batches:
            sums = np.array([grammar(text) for text in texts]).reshape(-1, len(FEATURES))
            yield pd.Series(1 / (1 + np.exp(-weights[0] - sums @ weights[1:])))

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))


def third(column: str = "doc_id") -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3


def document_toxicity(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of all documents; a third of them, chosen by id, is never learned from."""
    docs = read_table(spark, source_dir, "documents")
    fold = F.when(third() == 0, 0).when(third() == 2, 1)
    cues, weights = fit(docs, read_table(spark, source_dir, "labels"), fold)
    scored = docs.select("doc_id", toxicity(spark, F.col("text"), cues, weights).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(third() == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
