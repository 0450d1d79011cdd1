"""From order to invoice: how many orders are billed, how soon, and whether the amounts agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import billed, channel_letter, month_label, qualifying_order
from ledgerlens.operators.channels import CHANNELS, TOTAL
from ledgerlens.operators.components import components
from ledgerlens.sources.storage import Scratch

INVOICE_KEY = ["branch_id", "series", "invoice_no"]


def first_billed(order_invoices: DataFrame, invoices: DataFrame) -> DataFrame:
    """``(order_no, billed_at)``: the earliest billed invoice of each order that has one."""
    headers = invoices.filter(billed("status")).select(*INVOICE_KEY, "issued_at")
    return order_invoices.join(headers, INVOICE_KEY).groupBy("order_no").agg(F.min("issued_at").alias("billed_at"))


def order_to_invoice_conversion(sales_orders: DataFrame, order_invoices: DataFrame, invoices: DataFrame,
                                branch: int | None = 0) -> DataFrame:
    """Qualifying orders and the share billed, per seller for telesales, mobile and all channels together.

    An order billed in parts counts once. A channel without orders has no row.
    """
    orders = sales_orders.filter(qualifying_order("order_type", "status") & F.col("seller_id").isNotNull())
    if branch is not None:
        orders = orders.filter(F.col("branch_id") == F.lit(branch))
    orders = orders.select("order_no", "seller_id", channel_letter("origin").alias("letter")).dropDuplicates(["order_no"])
    known = F.when(F.col("letter").isin(*CHANNELS), F.col("letter"))
    rows = orders.join(first_billed(order_invoices, invoices), "order_no", "left").select(
        "seller_id", "billed_at", F.explode(F.array_compact(F.array(known, F.lit(TOTAL)))).alias("channel")
    )
    counts = rows.groupBy("seller_id", "channel").agg(F.count(F.lit(1)).alias("order_count"), F.count("billed_at").alias("billed_count"))
    return counts.withColumn("billed_pct", F.col("billed_count").cast("double") / F.col("order_count") * F.lit(100.0))


def order_billing_time(sales_orders: DataFrame, order_invoices: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per branch and order month, within how many days half and nine tenths of the billed orders were billed."""
    orders = sales_orders.filter(qualifying_order("order_type", "status"))
    orders = orders.select("order_no", "branch_id", "ordered_at").dropDuplicates(["order_no"])
    days = F.datediff(F.col("billed_at").cast("date"), F.col("ordered_at").cast("date")).alias("days")
    took = orders.join(first_billed(order_invoices, invoices), "order_no").select("branch_id", month_label("ordered_at").alias("period"), days)
    # Orders are counted per number of days first, so that a busy month reaches its task as few rows.
    counted = took.groupBy("branch_id", "period", "days").agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("branch_id", "period")
    upto = counted.select("*", F.sum("n").over(month.orderBy("days")).alias("upto"), F.sum("n").over(month).alias("total"))
    return upto.groupBy("branch_id", "period").agg(
        F.sum("n").alias("billed_orders"),
        F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col("days"))).alias("median_days"),
        F.min(F.when(10 * F.col("upto") >= 9 * F.col("total"), F.col("days"))).alias("p90_days"),
    )


def order_billing_reconciliation(sales_orders: DataFrame, order_invoices: DataFrame, invoices: DataFrame) -> DataFrame:
    """Ordered against invoiced value per group of orders and billed invoices that links connect.

    An order may be billed in parts and an invoice may bill several orders, so only whole groups compare. A group
    is named by its smallest order. Copies of a header or a link count once, and a null amount counts as 0.
    Orders of any status take part; orders and invoices without a link are in no group.
    """
    scratch = Scratch(sales_orders.sparkSession, "order-billing")
    headers = invoices.filter(billed("status")).groupBy(*INVOICE_KEY).agg(F.max("total").alias("total"))
    orders = sales_orders.groupBy("order_no").agg(F.max("amount").alias("amount"))
    known = order_invoices.join(orders.select("order_no"), "order_no", "left_semi")
    links = scratch.store(known.join(headers, INVOICE_KEY).select("order_no", *INVOICE_KEY, "total"), "links")
    # All orders of an invoice link to its smallest one: as many edges as links, however many orders it bills.
    heads = scratch.store(links.groupBy(*INVOICE_KEY).agg(F.min("order_no").alias("head"), F.max("total").alias("total")), "invoices")
    edges = links.join(heads.drop("total"), INVOICE_KEY).select(F.col("order_no").alias("a"), F.col("head").alias("b"))
    groups = components(edges)
    ordered = groups.join(orders, F.col("node") == F.col("order_no")).groupBy(F.col("component").alias("group_id")).agg(
        F.count(F.lit(1)).alias("order_count"), amount_sum("amount").alias("ordered_amount")
    )
    invoiced = groups.join(heads, F.col("node") == F.col("head")).groupBy(F.col("component").alias("group_id")).agg(
        F.count(F.lit(1)).alias("invoice_count"), amount_sum("total").alias("invoiced_total")
    )
    return ordered.join(invoiced, "group_id").select(
        "group_id", "order_count", "invoice_count", "ordered_amount", "invoiced_total",
        (F.col("invoiced_total") - F.col("ordered_amount")).alias("difference"),
    )


def amount_sum(name: str) -> Column:
    """The exact sum of an amount, 0 where all are null."""
    return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,4)")


QUALIFYING_SQL = "upper(rtrim(o.order_type)) <> 'C' AND upper(rtrim(o.status)) IN ('P', 'D')"
FIRST_BILLED_SQL = """
SELECT order_no, MIN(issued_at) AS billed_at FROM order_invoices JOIN invoices USING (branch_id, series, invoice_no)
WHERE upper(rtrim(status)) = 'F' GROUP BY 1
"""

ORDER_TO_INVOICE_CONVERSION_SQL = f"""
WITH o AS (SELECT DISTINCT o.order_no, o.seller_id, upper(substring(o.origin, 1, 1)) AS letter FROM sales_orders o
           WHERE o.branch_id = 0 AND o.seller_id IS NOT NULL AND {QUALIFYING_SQL}),
c(channel) AS (VALUES ('T'), ('M'), ('Total'))
SELECT o.seller_id, c.channel, COUNT(*) AS order_count, COUNT(b.billed_at) AS billed_count,
       CAST(COUNT(b.billed_at) AS DOUBLE) / COUNT(*) * 100 AS billed_pct
FROM o LEFT JOIN ({FIRST_BILLED_SQL}) b USING (order_no) JOIN c ON c.channel = 'Total' OR c.channel = o.letter GROUP BY 1, 2
"""

ORDER_BILLING_TIME_SQL = f"""
WITH o AS (SELECT DISTINCT o.order_no, o.branch_id, o.ordered_at FROM sales_orders o WHERE {QUALIFYING_SQL}),
d AS (SELECT branch_id, strftime(ordered_at, '%Y/%m') AS period, CAST(CAST(billed_at AS DATE) - CAST(ordered_at AS DATE) AS INTEGER) AS days
      FROM o JOIN ({FIRST_BILLED_SQL}) b USING (order_no))
SELECT branch_id, period, COUNT(*) AS billed_orders, quantile_disc(days, 0.5) AS median_days, quantile_disc(days, 0.9) AS p90_days
FROM d GROUP BY 1, 2
"""

ORDER_BILLING_RECONCILIATION_SQL = """
WITH RECURSIVE i AS (SELECT branch_id, series, invoice_no, MAX(total) AS total FROM invoices WHERE upper(rtrim(status)) = 'F' GROUP BY ALL),
o AS (SELECT order_no, MAX(amount) AS amount FROM sales_orders GROUP BY ALL),
l AS (SELECT DISTINCT order_no, branch_id, series, invoice_no FROM order_invoices SEMI JOIN o USING (order_no) SEMI JOIN i USING (branch_id, series, invoice_no)),
pair AS (SELECT DISTINCT x.order_no AS a, y.order_no AS b FROM l x JOIN l y USING (branch_id, series, invoice_no)),
reached(a, b) AS (SELECT a, b FROM pair UNION SELECT r.a, p.b FROM reached r JOIN pair p ON r.b = p.a),
g AS (SELECT a AS order_no, MIN(b) AS group_id FROM reached GROUP BY 1),
ordered AS (SELECT group_id, COUNT(*) AS order_count, SUM(COALESCE(amount, 0)) AS amount FROM g JOIN o USING (order_no) GROUP BY 1),
billed AS (SELECT DISTINCT group_id, branch_id, series, invoice_no FROM l JOIN g USING (order_no)),
invoiced AS (SELECT group_id, COUNT(*) AS invoice_count, SUM(COALESCE(total, 0)) AS total FROM billed JOIN i USING (branch_id, series, invoice_no) GROUP BY 1)
SELECT group_id, order_count, invoice_count, amount AS ordered_amount, total AS invoiced_total, total - amount AS difference
FROM ordered JOIN invoiced USING (group_id)
"""
