"""Receivables: open items, customer credit status, aging buckets and exposure per seller."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import days_between, open_receivable, pct, ts_lit
from ledgerlens.operators.sellers import assigned_pairs

MONEY_SUM = "decimal(28,4)"
# Payment status labels shown on the customer page: no open item, in arrears, up to date.
NO_PENDING = "Sem Pendências"
IN_ARREARS = "Inadimplente"
UP_TO_DATE = "Em dia"


def _open_items(receivables: DataFrame, as_of: datetime) -> DataFrame:
    """Open receivables with ``days_to_due`` (negative when overdue, NULL without a due date)."""
    return receivables.filter(open_receivable("status", "balance")).withColumn(
        "days_to_due", days_between(F.col("due_at"), ts_lit(as_of)).cast("int")
    )


def open_receivables(receivables: DataFrame, customers: DataFrame, as_of: datetime,
                     customer_id: int | None = None) -> DataFrame:
    """Every open receivable of a known customer with a positive balance, repeats kept."""
    rows = _open_items(receivables, as_of)
    if customer_id is not None:
        rows = rows.filter(F.col("customer_id") == F.lit(customer_id))
    return rows.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", "balance", "days_to_due"
    )


def open_totals(receivables: DataFrame, as_of: datetime) -> DataFrame:
    """Per customer: open and overdue balance sums and the number of open and overdue items."""
    overdue = F.col("days_to_due") < 0
    return _open_items(receivables, as_of).groupBy("customer_id").agg(
        F.sum("balance").alias("total_open"),
        F.sum(F.when(overdue, F.col("balance"))).alias("total_overdue"),
        F.count(F.lit(1)).alias("open_items"),
        F.count(F.when(overdue, F.lit(1))).alias("overdue_items"),
    )


def portfolio_default_rate(receivables: DataFrame, as_of: datetime) -> DataFrame:
    """One row: what is open and overdue over all customers, by value and by number of customers; zeros if nothing is open."""
    totals = open_totals(receivables, as_of)
    row = totals.agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("total_open", "total_overdue")),
        F.count("customer_id").alias("open_customers"),
        F.count(F.when(F.col("overdue_items") > 0, F.col("customer_id"))).alias("overdue_customers"),
    )
    return row.select(
        "*",
        pct(F.col("total_overdue"), F.col("total_open")).alias("overdue_pct"),
        pct(F.col("overdue_customers"), F.col("open_customers")).alias("overdue_customers_pct"),
    )


def credit_status(receivables: DataFrame, customers: DataFrame, as_of: datetime,
                  customer_id: int | None = None) -> DataFrame:
    """For every customer: open and overdue totals, remaining credit and a payment status label."""
    base = customers.select("customer_id", "credit_limit")
    if customer_id is not None:
        base = base.filter(F.col("customer_id") == F.lit(customer_id))
    j = base.join(open_totals(receivables, as_of), "customer_id", "left")
    total_open = F.coalesce(F.col("total_open"), F.lit(0)).cast(MONEY_SUM)
    total_overdue = F.coalesce(F.col("total_overdue"), F.lit(0)).cast(MONEY_SUM)
    status = (
        F.when(F.coalesce(F.col("open_items"), F.lit(0)) == 0, F.lit(NO_PENDING))
        .when(F.col("overdue_items") > 0, F.lit(IN_ARREARS))
        .otherwise(F.lit(UP_TO_DATE))
    )
    return j.select(
        "customer_id",
        total_open.alias("total_open"),
        total_overdue.alias("total_overdue"),
        (F.coalesce(F.col("credit_limit"), F.lit(0)) - total_open).alias("available_credit"),
        status.alias("status"),
        F.when(status == F.lit(IN_ARREARS), total_overdue).otherwise(total_open).alias("headline_amount"),
    )


def receivables_aging(receivables: DataFrame, as_of: datetime) -> DataFrame:
    """Open balances per customer in aging buckets by days overdue at ``as_of``."""
    late = days_between(ts_lit(as_of), F.col("due_at"))
    buckets = {
        "not_due": F.col("due_at").isNull() | (late <= 0),
        "overdue_1_30": late.between(1, 30),
        "overdue_31_60": late.between(31, 60),
        "overdue_61_90": late.between(61, 90),
        "overdue_over_90": late > 90,
    }
    rows = receivables.filter(open_receivable("status", "balance"))
    aggs = [
        F.coalesce(F.sum(F.when(cond, F.col("balance"))), F.lit(0)).cast(MONEY_SUM).alias(name)
        for name, cond in buckets.items()
    ]
    agg = rows.groupBy("customer_id").agg(*aggs)
    total = sum((F.col(name) for name in buckets), F.lit(0))
    return agg.withColumn("total_open", total.cast(MONEY_SUM))


def credit_exposure_by_seller(customer_sellers: DataFrame, customers: DataFrame,
                              receivables: DataFrame, as_of: datetime) -> DataFrame:
    """Open and overdue receivables of each seller's assigned customers."""
    pairs = assigned_pairs(customers, customer_sellers)
    totals = open_totals(receivables, as_of).select("customer_id", "total_open", "total_overdue")
    return (
        pairs.join(totals, "customer_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("total_open"), F.lit(0)).cast(MONEY_SUM).alias("total_open"),
            F.coalesce(F.sum("total_overdue"), F.lit(0)).cast(MONEY_SUM).alias("total_overdue"),
        )
    )


def credit_limit_breaches(receivables: DataFrame, customers: DataFrame, as_of: datetime) -> DataFrame:
    """Customers whose open receivables exceed a positive credit limit, by how much and how late.

    Customers without a limit (NULL or 0) are not judged here; credit_status shows them.
    """
    limits = customers.filter(F.col("credit_limit") > 0).select("customer_id", "customer_name", "credit_limit")
    totals = open_totals(receivables, as_of)
    return (
        limits.join(totals, "customer_id")
        .filter(F.col("total_open") > F.col("credit_limit"))
        .select(
            "customer_id", "customer_name", "credit_limit",
            F.col("total_open").cast(MONEY_SUM).alias("total_open"),
            F.coalesce(F.col("total_overdue"), F.lit(0)).cast(MONEY_SUM).alias("total_overdue"),
            (F.col("total_open") - F.col("credit_limit")).alias("excess"),
        )
    )


OPEN_SQL = "upper(rtrim(status)) IN ('A', 'P') AND balance > 0"

OPEN_RECEIVABLES_SQL = f"""
SELECT customer_id, balance,
       CAST(date_diff('day', DATE '2025-06-20', CAST(due_at AS DATE)) AS INTEGER) AS days_to_due
FROM receivables
WHERE {OPEN_SQL} AND customer_id IN (SELECT customer_id FROM customers)
"""

CREDIT_STATUS_SQL = f"""
WITH o AS (
  SELECT customer_id, SUM(balance) AS total_open,
         SUM(CASE WHEN CAST(due_at AS DATE) < DATE '2025-06-20' THEN balance END) AS total_overdue,
         COUNT(*) AS n_open,
         COUNT(*) FILTER (WHERE CAST(due_at AS DATE) < DATE '2025-06-20') AS n_overdue
  FROM receivables WHERE {OPEN_SQL} GROUP BY customer_id)
SELECT c.customer_id,
       COALESCE(o.total_open, 0) AS total_open,
       COALESCE(o.total_overdue, 0) AS total_overdue,
       COALESCE(c.credit_limit, 0) - COALESCE(o.total_open, 0) AS available_credit,
       CASE WHEN COALESCE(o.n_open, 0) = 0 THEN 'Sem Pendências'
            WHEN o.n_overdue > 0 THEN 'Inadimplente' ELSE 'Em dia' END AS status,
       CASE WHEN o.n_overdue > 0 THEN COALESCE(o.total_overdue, 0) ELSE COALESCE(o.total_open, 0) END
         AS headline_amount
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id
"""

RECEIVABLES_AGING_SQL = f"""
WITH r AS (
  SELECT customer_id, balance, due_at,
         date_diff('day', CAST(due_at AS DATE), DATE '2025-06-20') AS late
  FROM receivables WHERE {OPEN_SQL})
SELECT customer_id,
  COALESCE(SUM(balance) FILTER (WHERE due_at IS NULL OR late <= 0), 0) AS not_due,
  COALESCE(SUM(balance) FILTER (WHERE late BETWEEN 1 AND 30), 0) AS overdue_1_30,
  COALESCE(SUM(balance) FILTER (WHERE late BETWEEN 31 AND 60), 0) AS overdue_31_60,
  COALESCE(SUM(balance) FILTER (WHERE late BETWEEN 61 AND 90), 0) AS overdue_61_90,
  COALESCE(SUM(balance) FILTER (WHERE late > 90), 0) AS overdue_over_90,
  SUM(balance) AS total_open
FROM r GROUP BY customer_id
"""

CREDIT_EXPOSURE_BY_SELLER_SQL = f"""
WITH a AS (
  SELECT DISTINCT cs.seller_id, c.customer_id
  FROM customer_sellers cs JOIN customers c ON c.tax_id = cs.tax_id),
o AS (
  SELECT customer_id, SUM(balance) AS total_open,
         SUM(CASE WHEN CAST(due_at AS DATE) < DATE '2025-06-20' THEN balance END) AS total_overdue
  FROM receivables WHERE {OPEN_SQL} GROUP BY customer_id)
SELECT a.seller_id, COUNT(*) AS customers,
       COALESCE(SUM(o.total_open), 0) AS total_open,
       COALESCE(SUM(o.total_overdue), 0) AS total_overdue
FROM a LEFT JOIN o ON o.customer_id = a.customer_id
GROUP BY a.seller_id
"""

CREDIT_LIMIT_BREACHES_SQL = f"""
WITH o AS (
  SELECT customer_id, SUM(balance) AS total_open,
         SUM(CASE WHEN CAST(due_at AS DATE) < DATE '2025-06-20' THEN balance END) AS total_overdue
  FROM receivables WHERE {OPEN_SQL} GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, c.credit_limit, o.total_open, COALESCE(o.total_overdue, 0) AS total_overdue,
       o.total_open - c.credit_limit AS excess
FROM customers c JOIN o ON o.customer_id = c.customer_id
WHERE c.credit_limit > 0 AND o.total_open > c.credit_limit
"""

PORTFOLIO_DEFAULT_RATE_SQL = """
WITH o AS (SELECT *, COALESCE(CAST(due_at AS DATE) < DATE '2025-06-20', FALSE) AS late FROM receivables
           WHERE upper(rtrim(status)) IN ('A', 'P') AND balance > 0),
t AS (SELECT COALESCE(SUM(balance), 0) AS total_open, COALESCE(SUM(balance) FILTER (WHERE late), 0) AS total_overdue,
             COUNT(DISTINCT customer_id) AS open_customers, COUNT(DISTINCT customer_id) FILTER (WHERE late) AS overdue_customers FROM o)
SELECT *, COALESCE(CAST(total_overdue AS DOUBLE) / NULLIF(CAST(total_open AS DOUBLE), 0) * 100, 0) AS overdue_pct,
       COALESCE(CAST(overdue_customers AS DOUBLE) / NULLIF(open_customers, 0) * 100, 0) AS overdue_customers_pct FROM t
"""
