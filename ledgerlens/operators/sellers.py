"""Seller lists and seller portfolio checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import Period, billed, pct


def active_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers that are not blocked (a NULL flag counts as blocked), ordered by name."""
    return (
        sellers.filter(F.col("blocked") == 0)
        .select("seller_id", "seller_name")
        .orderBy("seller_name", "seller_id")
    )


def sellers_with_orders(sellers: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Sellers with at least one sales order ever, whatever its status, branch or date."""
    # Distinct seller ids shrink to a few rows per partition before the shuffle.
    with_orders = sales_orders.select("seller_id").where(F.col("seller_id").isNotNull()).distinct()
    return sellers.join(with_orders, "seller_id", "left_semi").select("seller_id", "seller_name")


def assigned_pairs(customers: DataFrame, customer_sellers: DataFrame) -> DataFrame:
    """Distinct (customer_id, seller_id) assignments, matching bridge and customer tax ids exactly."""
    return (
        customers.select("customer_id", "tax_id")
        .join(customer_sellers.select("tax_id", "seller_id"), "tax_id")
        .select("customer_id", "seller_id")
        .distinct()
    )


def seller_portfolio_leakage(invoices: DataFrame, customers: DataFrame, customer_sellers: DataFrame,
                             period: Period) -> DataFrame:
    """Per seller, billed invoices to customers not assigned to it, against all its invoices."""
    # Collapse invoices to one row per (seller, customer) first: the hot customer becomes one row.
    per_pair = (
        invoices.filter(
            billed("status") & period.contains("issued_at")
            & F.col("customer_id").isNotNull() & F.col("seller_id").isNotNull()
        )
        .groupBy("seller_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("revenue"))
    )
    flagged = per_pair.join(
        assigned_pairs(customers, customer_sellers).withColumn("assigned", F.lit(True)),
        ["customer_id", "seller_id"],
        "left",
    )
    outside = F.col("assigned").isNull()
    agg = flagged.groupBy("seller_id").agg(
        F.sum("n").alias("invoices"),
        F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).alias("outside_invoices"),
        F.coalesce(F.sum(F.when(outside, F.col("revenue"))), F.lit(0)).cast("decimal(28,4)").alias("outside_revenue"),
    )
    return agg.withColumn("outside_pct", pct(F.col("outside_invoices"), F.col("invoices")))


BILLED_SQL = "upper(rtrim(status)) = 'F'"
CUSTOMER_PERIOD_SQL = "issued_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:00'"

ACTIVE_SELLERS_SQL = """
SELECT seller_id, seller_name FROM sellers WHERE blocked = 0 ORDER BY seller_name, seller_id
"""

SELLERS_WITH_ORDERS_SQL = """
SELECT DISTINCT s.seller_id, s.seller_name
FROM sellers s JOIN sales_orders o ON o.seller_id = s.seller_id
"""

SELLER_PORTFOLIO_LEAKAGE_SQL = f"""
WITH a AS (
  SELECT DISTINCT c.customer_id, cs.seller_id
  FROM customers c JOIN customer_sellers cs ON cs.tax_id = c.tax_id),
i AS (
  SELECT i.seller_id, i.total,
         NOT EXISTS (SELECT 1 FROM a WHERE a.customer_id = i.customer_id AND a.seller_id = i.seller_id) AS outside
  FROM invoices i
  WHERE {BILLED_SQL} AND {CUSTOMER_PERIOD_SQL}
    AND i.customer_id IS NOT NULL AND i.seller_id IS NOT NULL)
SELECT seller_id, COUNT(*) AS invoices,
       COUNT(*) FILTER (WHERE outside) AS outside_invoices,
       COALESCE(SUM(total) FILTER (WHERE outside), 0) AS outside_revenue,
       CAST(COUNT(*) FILTER (WHERE outside) AS DOUBLE) / COUNT(*) * 100 AS outside_pct
FROM i GROUP BY seller_id
"""
