"""Market-basket analysis over billed invoices: product pairs, frequent sets and rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import Period
from ledgerlens.operators.products import INVOICE_KEY, billed_headers, dealt_lines


def basket_items(invoices: DataFrame, items: DataFrame, period: Period) -> DataFrame:
    """Distinct (basket, product) rows: baskets are distinct billed invoice keys in the period."""
    baskets = billed_headers(invoices, period, customers_only=False).select(*INVOICE_KEY).distinct()
    lines = items.filter(F.col("product_id").isNotNull()).select(*INVOICE_KEY, "product_id")
    lines = dealt_lines(lines, items, *INVOICE_KEY)
    return lines.join(baskets, INVOICE_KEY).distinct()


def baskets(invoices: DataFrame, items: DataFrame, period: Period) -> DataFrame:
    """One row per basket with its distinct products (empty for invoices without lines)."""
    keys = billed_headers(invoices, period, customers_only=False).select(*INVOICE_KEY).distinct()
    per_basket = basket_items(invoices, items, period).groupBy(*INVOICE_KEY).agg(
        F.collect_list("product_id").alias("items")
    )
    return keys.join(per_basket, INVOICE_KEY, "left").select(
        *INVOICE_KEY, F.coalesce(F.col("items"), F.array().cast("array<bigint>")).alias("items")
    )


def product_pair_cooccurrence(invoices: DataFrame, items: DataFrame, period: Period,
                              min_baskets: int = 10) -> DataFrame:
    """Unordered product pairs held together by at least ``min_baskets`` billed invoices.

    Apriori pruning first: a pair can only reach the threshold if both products do, so pairs are
    only formed among frequent products, and only inside one invoice (bounded by its lines).
    """
    bi = basket_items(invoices, items, period)
    frequent = bi.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_baskets)
    kept = bi.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select(*INVOICE_KEY, F.col("product_id").alias("product_a"))
    b = kept.select(*INVOICE_KEY, F.col("product_id").alias("product_b"))
    return (
        a.join(b, INVOICE_KEY)
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .filter(F.col("invoices") >= min_baskets)
    )


def _fpgrowth(invoices: DataFrame, items: DataFrame, period: Period, min_support: float,
              min_confidence: float = 0.0):
    data = baskets(invoices, items, period).select("items")
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(data), data


def frequent_product_sets(invoices: DataFrame, items: DataFrame, period: Period,
                          min_support: float = 0.02) -> DataFrame:
    """Every product set contained in at least ``min_support`` of the billed baskets.

    Parallel FP-growth (Spark ML): the baskets are sharded by item, so no single task sees all.
    """
    model, data = _fpgrowth(invoices, items, period, min_support)
    n = data.count()
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("support_count"))
    return sets.select("items", "support_count", (F.col("support_count") / F.lit(max(n, 1))).alias("support"))


def association_rules(invoices: DataFrame, items: DataFrame, period: Period, min_support: float = 0.02,
                      min_confidence: float = 0.2) -> DataFrame:
    """Rules X -> y over frequent sets, with support, confidence and lift."""
    model, _ = _fpgrowth(invoices, items, period, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support", "confidence", "lift",
    )


BASKETS_SQL = """
WITH b AS (SELECT DISTINCT branch_id, series, invoice_no FROM invoices
           WHERE upper(rtrim(status)) = 'F'
             AND issued_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:00'),
bi AS (SELECT DISTINCT it.branch_id, it.series, it.invoice_no, it.product_id
       FROM invoice_items it JOIN b USING (branch_id, series, invoice_no)
       WHERE it.product_id IS NOT NULL)
"""

PRODUCT_PAIR_COOCCURRENCE_SQL = BASKETS_SQL + """
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS invoices
FROM bi x JOIN bi y ON x.branch_id = y.branch_id AND x.series = y.series AND x.invoice_no = y.invoice_no
                   AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 10
"""
