"""Connected components of a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlens.sources.storage import Scratch


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``(a, b)``; a component is named by its smallest node.

    Each round takes the smallest label among neighbours and then that label's own label, which halves
    long chains. It goes on until nothing changes. Labels of earlier rounds are removed.
    """
    scratch = Scratch(edges.sparkSession, "components")
    both = scratch.store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    first = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    labels = scratch.store(first, "labels-0")
    for k in count(1):
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        further = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved, seen = nearer.join(further, "label"), Observation()
        counted = moved.observe(seen, F.count_if(F.col("old") != F.col("next")).alias("changed"))
        labels = scratch.store(counted.select("node", F.col("next").alias("component")), f"labels-{k}")
        scratch.remove(f"labels-{k - 1}")
        if not seen.get["changed"]:
            scratch.remove("links")
            return labels


def regrouped(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``(node, component)`` once further links ``(a, b)`` hold too.

    Only links between different components are followed, from component to component.
    """
    a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    between = links.join(a, "a", "left").join(b, "b", "left")
    between = between.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")).where("a != b")
    merged = components(between)
    moved = merged.select(F.col("node").alias("component"), F.col("component").alias("into"))
    old = groups.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return old.union(merged.join(groups, "node", "left_anti"))
