"""Personal data found by fixed formats, and further identifiers found by bootstrapping.

Emails, IP addresses, payment cards and phone numbers have fixed formats. Other identifiers (keys,
tokens, passwords) are learned: some are recognised by a seed rule, the patterns around seeds are
scored over the whole corpus, identifiers inside trusted patterns become known and raise the score
of further patterns. In the end the trusted patterns mark identifiers no seed rule names.

A pattern is the label before an identifier (``token=``) or its form (lead, alphabet and length).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import bound, read_table, stored

LOCAL = "[A-Za-z0-9._%+-]"
# A match starts where its first run of characters starts, or where the match before it ended.
EMAIL = rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Only with a digit and a letter, so a long plain word stays in the text before the match, as its label.
IDENTIFIER = r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{12,}+"
LABEL = r"([A-Za-z_]{3,24})\x20?[=:]\x20?[\"']?$"
LABEL_REACH = 30
SEED_LABELS = ("password", "passwd", "secret", "token", "api_key")  # common names of credentials
# The whole value after such a name, symbols included, if it has six characters and a digit and a letter among them.
SEED_VALUE = (
    rf"(?<=(?:{'|'.join(SEED_LABELS)})\x20?[=:]\x20?[\"']?)"
    r"(?=[^\s\"']*[0-9])(?=[^\s\"']*[A-Za-z])[^\s\"']{5,}[^\s\"'.,;:!?)\]}]"
)
SEED_FORM = "^AKIA[A-Z0-9]{16}$"  # public format of access key ids

SLOTS = 1 << 20  # of hashes of texts that hold learned identifiers

FOUND = "array<struct<kind:string,start:int,end:int>>"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    backwards = F.split(F.reverse(number), "")
    values = F.transform(
        backwards, lambda d, i: F.when(i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d).cast("int")
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def is_ip(match: Column) -> Column:
    return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")


def is_card(match: Column) -> Column:
    return F.length(digits(match)).between(13, 19) & passes_luhn(digits(match))


def is_phone(match: Column) -> Column:
    return F.length(digits(match)).between(9, 15)


KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {  # kind: what a text must hold, format, test
    "email": ("@", EMAIL, lambda match: F.lit(True)),
    "ip": (".", IP, is_ip),
    "card": ("", CARD, is_card),
    "phone": ("+", PHONE, is_phone),
}


def running_sums(values: Column) -> Column:
    """The sum of each number of an array and all before it.

    Sums grow an array step by step, which copies it, so they are taken over about as many parts as a part has numbers.
    """

    def sums(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0)), lambda done, v: F.array_append(done, F.element_at(done, -1) + v))

    def whole(given: Column) -> Column:
        part = F.ceil(F.sqrt(F.size(given))).cast("int")
        starts = F.sequence(F.lit(1), F.size(given), part)
        return bound(F.transform(starts, lambda start: sums(F.slice(given, start, part))), joined)

    def joined(parts: Column) -> Column:
        before = sums(F.transform(parts, lambda p: F.element_at(p, -1)))
        moved = F.zip_with(parts, before, lambda p, b: F.transform(F.slice(p, F.lit(2), F.size(p)), lambda v: v + b))
        return F.flatten(F.slice(moved, F.lit(1), F.size(parts)))

    return bound(values, lambda v: F.when(F.size(v) > 0, whole(v)).otherwise(v))


def matches(text: Column, pattern: str) -> Column:
    """All matches as (value, before, start, end) in code points; ``before`` is the text since the last match."""

    def place(found: Column) -> Column:
        values, gaps = found["values"], found["gaps"]
        steps = F.transform(values, lambda v, i: F.length(F.get(gaps, i)) + F.length(v))
        return bound(running_sums(steps), lambda ends: F.transform(values, lambda v, i: F.struct(
            v.alias("value"),
            F.right(F.get(gaps, i), F.lit(LABEL_REACH)).alias("before"),
            (F.get(ends, i) - F.length(v)).alias("start"),
            F.get(ends, i).alias("end"),
        )))

    def some(values: Column) -> Column:
        both = F.struct(values.alias("values"), F.split(text, pattern, -1).alias("gaps"))
        return F.when(F.size(values) > 0, bound(both, place))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), some)


def base_spans(text: Column, kind: str) -> Column:
    """Matches of one kind that pass its test, leftmost first; ones that fail are dropped, not retried."""
    needs, pattern, test = KINDS[kind]
    kept = F.filter(matches(text, pattern), lambda m: test(m["value"]))
    spans = F.transform(kept, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.coalesce(F.when(F.contains(text, F.lit(needs)), spans), F.array().cast(FOUND))


def identifiers(text: Column) -> Column:
    """Values of named credentials and other strings of 12 letters and digits or more, each with its two patterns."""

    def described(m: Column) -> Column:
        value = m["value"]
        label = F.lower(F.regexp_extract(m["before"], LABEL, 1))
        alphabet = (
            F.when(value.rlike("^[0-9a-f]+$"), "hex").when(value.rlike("^[A-Z0-9]+$"), "upper").otherwise("mixed")
        )
        lead = F.when(alphabet == "hex", "").otherwise(F.regexp_extract(value, "^[A-Za-z]{0,4}", 0))
        return F.struct(
            value.alias("value"),
            F.when(label != "", F.concat(label, F.lit("="))).alias("label"),
            F.concat_ws(":", alphabet, lead, F.length(value)).alias("form"),
            m["start"].alias("start"),
            m["end"].alias("end"),
        )

    return F.coalesce(F.transform(matches(text, f"{SEED_VALUE}|{IDENTIFIER}"), described), F.array().cast("array<struct<value:string,label:string,form:string,start:int,end:int>>"))


def trusted_patterns(found: DataFrame, confidence: float = 0.8) -> DataFrame:
    """The column ``pattern``: those of which at least ``confidence`` of the distinct identifiers are known to be private.

    Identifiers and patterns form a graph. Seeds are known first; each round scores all patterns and
    then knows every identifier inside a trusted one, until a round trusts no further pattern.
    All identifiers that match a seed rule share a pattern that holds no others, so they are always
    found. Size plays no part: a pattern below five identifiers is trusted only if all of them are
    known already.
    """
    seed = F.col("value").rlike(SEED_FORM) | F.coalesce(F.rtrim("label", F.lit("=")).isin(*SEED_LABELS), F.lit(False))
    edges = found.select("value", F.explode(F.array_compact(F.array("label", "form"))).alias("pattern"), seed.alias("seed"))
    graph = stored(edges.groupBy("value", "pattern").agg(F.max("seed").alias("seed")), "identifier-patterns")
    known = graph.groupBy("value").agg(F.max("seed").alias("known"))
    size = 0
    while True:
        scored = graph.join(known, "value").groupBy("pattern").agg(F.avg(F.col("known").cast("int")).alias("score"))
        trusted = stored(scored.where(F.col("score") >= confidence).select("pattern"), "trusted-patterns")
        before, size = size, trusted.count()
        if size == before:  # trusted patterns stay trusted, so the set is the same
            return trusted
        marked = graph.join(trusted.withColumn("trusted", F.lit(True)), "pattern", "left")
        known = marked.groupBy("value").agg(F.max(F.col("seed") | F.col("trusted").isNotNull()).alias("known"))


def learned_spans(docs: DataFrame) -> DataFrame:
    """``text_sha256`` and ``learned``, the identifiers inside trusted patterns, for each text that has any."""
    text = F.coalesce("text", F.lit(""))
    places = docs.select(F.sha2(text, 256).alias("text_sha256"), F.explode(identifiers(text)).alias("i"))
    found = stored(places.select("text_sha256", "i.*"), "identifiers")
    span = F.struct(F.lit("secret").alias("kind"), "start", "end").alias("span")
    held = found.select("text_sha256", span, F.explode(F.array_compact(F.array("label", "form"))).alias("pattern"))
    private = held.join(trusted_patterns(found), "pattern", "left_semi")
    return stored(private.groupBy("text_sha256").agg(F.sort_array(F.collect_set("span")).alias("learned")), "learned-spans")


def parted(texts: DataFrame, learned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``texts`` that may be in ``learned``, by ``text_sha256``, and those that are surely not.

    Few texts hold learned identifiers. At most SLOTS numbers tell them from the others, which need no shuffle.
    """
    slot = F.pmod(F.xxhash64("text_sha256"), F.lit(SLOTS)).cast("int").alias("slot")
    used, dealt = F.broadcast(learned.select(slot).distinct()), texts.withColumn("slot", slot)
    return dealt.join(used, "slot", "left_semi").drop("slot"), dealt.join(used, "slot", "left_anti").drop("slot")


def private_spans(docs: DataFrame) -> DataFrame:
    """The row of ``docs`` as ``row`` and ``private``: (kind, start, end) in code points, per kind.

    Learned identifiers have the kind ``secret``. A null or empty text has no spans. Columns of ``docs`` may have any name.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.struct(*(base_spans(text, k).alias(k) for k in KINDS))
    fixed = docs.select(F.struct("*").alias("row"), spans.alias("private"), F.sha2(text, 256).alias("text_sha256"))
    learned, none = learned_spans(docs), F.array().cast(FOUND)
    some, others = parted(fixed, learned)
    found = some.join(learned, "text_sha256", "left").select("row", "private", F.coalesce("learned", none).alias("learned"))
    found = found.union(others.select("row", "private", none.alias("learned")))
    return found.select("row", F.col("private").withField("secret", F.col("learned")).alias("private"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in square brackets; overlapping spans become one."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        part = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(part))).otherwise(state["parts"]).alias("parts"),
        )

    def joined(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, begin, step, joined)).otherwise(text)


def all_spans(kinds: tuple[str, ...]) -> Column:
    return F.concat(*(F.col(f"private.{kind}") for kind in kinds))


def mask_private(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data and learned identifiers masked; a null text stays null."""
    found = private_spans(docs)
    given = F.col("row.text")
    text = F.when(given.isNotNull(), masked(given, all_spans((*KINDS, "secret"))))
    return found.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where all documents hold personal data: counts per kind, a digest of the fixed formats, all spans."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = private_spans(docs)

    def written(kinds: tuple[str, ...]) -> Column:
        parts = F.transform(all_spans(kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    return found.select(
        "row.doc_id",
        *(F.size(f"private.{kind}").cast("long").alias(f"n_{kind}") for kind in (*KINDS, "secret")),
        F.sha2(written(tuple(KINDS)), 256).alias("base_sha256"),
        written((*KINDS, "secret")).alias("spans"),
    )
