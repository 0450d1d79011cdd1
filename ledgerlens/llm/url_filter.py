"""Allow and block lists for web addresses, held as a trie over reversed host labels and path segments.

An entry such as ``example.org/blog/`` fits that host and its subdomains where the path starts with
``/blog/``. Walking down the trie passes every entry that fits an address, longer ones later, so
the last one found decides: the entry of the longest host, and among those the one of the longest path.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import read_table

ALLOW, BLOCK = "allow", "block"
MAX_ENTRIES = 1_000_000  # an entry takes less than a kilobyte in each Python worker
BELOW = "/"  # never part of a host label or a path segment: leads from a host to its paths and from there to entries

#: Whole top-level domains with the parts of them that are decided otherwise.
PAGE_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def parts(url: str | None) -> tuple[str, str]:
    """Host in lower case and path of an address; both empty where it has no ``://``."""
    rest = (url or "").partition("://")[2]
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(ASCII_LOWER), slash + path


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Nested dictionaries of ``(verdict, "host/path")`` entries. Where both verdicts have the same entry, block wins."""
    root: dict = {}
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"unknown verdict {verdict!r}")
        host, slash, path = rule.partition("/")
        *whole, start = (slash + path).split("/")
        node = root
        for label in (*reversed(host.translate(ASCII_LOWER).split(".")), BELOW, *whole):
            node = node.setdefault(label, {})
        starts, lengths = node.setdefault(BELOW, ({}, set()))
        if verdict == BLOCK or start not in starts:
            starts[start] = rule, verdict
            lengths.add(len(start))
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The deciding entry and its verdict, or nothing."""
    found, at_host = (None, None), trie
    for label in reversed(host.split(".")):
        at_host = at_host.get(label)
        if at_host is None:
            break
        at_path = at_host.get(BELOW)
        for segment in path.split("/"):
            if at_path is None:
                break
            starts, lengths = at_path.get(BELOW, ({}, ()))
            fitting = [k for k in lengths if segment[:k] in starts]
            if fitting:
                found = starts[segment[: max(fitting)]]
            at_path = at_path.get(segment)
    return found


def judge_url(spark: SparkSession, url: Column, rules: Iterable[tuple[str, str]], otherwise: str = ALLOW) -> Column:
    """A struct of host, path, rule and verdict for each address.

    ``rules`` are pairs like ``("block", "example.org/blog/")``, MAX_ENTRIES at most, which every worker
    holds. An address that no entry fits has a null rule and the verdict ``otherwise``; so have
    null and empty addresses and those without ``://``, unless an entry without a host fits them.
    """
    rules = list(rules)
    if len(rules) > MAX_ENTRIES:
        raise ValueError(f"{len(rules)} entries are more than workers are sure to hold; split the list by top-level domain")
    trie = spark.sparkContext.broadcast(build_trie(rules))

    def judged(urls: pd.Series) -> pd.DataFrame:
        split = [parts(u) for u in urls]
        found = [longest_match(trie.value, *p) for p in split]
        rows = [(*p, rule, verdict or otherwise) for p, (rule, verdict) in zip(split, found)]
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return F.pandas_udf(judged, "host string, path string, rule string, verdict string")(url)


def allowed_pages(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = ALLOW) -> DataFrame:
    """The rows of ``pages`` whose ``url`` is allowed, with all their columns."""
    return pages.where(judge_url(pages.sparkSession, F.col("url"), rules, otherwise)["verdict"] == ALLOW)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page under PAGE_RULES; other pages are allowed."""
    judged = judge_url(spark, F.col("url"), PAGE_RULES).alias("judged")
    return read_table(spark, source_dir, "pages").select("page_id", judged).select("page_id", "judged.*")
