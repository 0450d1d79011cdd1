"""Revenue KPIs, trends and seller rankings over billed invoices."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from ledgerlens.functions import billed, month_label, pct, safe_ratio, share_pct, ts_lit
from ledgerlens.functions.dates import add_months, month_start

MONEY_SUM = "decimal(28,4)"


def _branch_filter(df: DataFrame, branch: int | None) -> DataFrame:
    return df if branch is None else df.filter(F.col("branch_id") == F.lit(branch))


def month_kpis(invoices: DataFrame, as_of: datetime, branch: int | None = 0) -> DataFrame:
    """This month's billed revenue, last month's, the invoice count and the active customers.

    "This month" runs from the first of ``as_of``'s month with no upper bound, so later-dated
    invoices count.  One scan feeds all four measures; the date filter prunes older files.
    """
    start, prev_start = month_start(as_of), add_months(month_start(as_of), -1)
    rows = _branch_filter(invoices, branch).filter(
        billed("status") & (F.col("issued_at") >= ts_lit(prev_start))
    )
    current = F.col("issued_at") >= ts_lit(start)
    return rows.agg(
        F.coalesce(F.sum(F.when(current, F.col("total"))), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum(F.when(~current, F.col("total"))), F.lit(0)).cast(MONEY_SUM).alias("prev_revenue"),
        F.count(F.when(current, F.lit(1))).alias("invoice_count"),
        F.count_distinct(F.when(current, F.col("customer_id"))).alias("active_customers"),
    )


def month_ratios(invoices: DataFrame, as_of: datetime, branch: int | None = 0) -> DataFrame:
    """Average ticket and growth against last month, from the exact decimal sums of month_kpis."""
    k = month_kpis(invoices, as_of, branch)
    return k.select(
        safe_ratio(F.col("revenue"), F.col("invoice_count")).alias("avg_ticket"),
        pct(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("growth_pct"),
    )


def revenue_trend(invoices: DataFrame, n: int = 12, branch: int | None = 0) -> DataFrame:
    """Billed revenue of the latest ``n`` months that have sales, oldest first; gaps stay gaps."""
    monthly = (
        _branch_filter(invoices, branch)
        .filter(billed("status"))
        .groupBy(F.trunc("issued_at", "month").alias("month"))
        .agg(F.sum("total").alias("revenue"))
    )
    latest = monthly.orderBy(F.desc("month")).limit(n)
    return latest.orderBy("month").select(month_label("month").alias("period"), "revenue")


def _seller_revenue_since(invoices: DataFrame, sellers: DataFrame, since: datetime) -> DataFrame:
    # Aggregate per seller_id before meeting the (small) seller table, then merge namesakes.
    per_id = (
        invoices.filter(billed("status") & (F.col("issued_at") >= ts_lit(since)))
        .groupBy("seller_id")
        .agg(F.sum("total").alias("revenue"))
    )
    return (
        per_id.join(sellers.select("seller_id", "seller_name"), "seller_id")
        .groupBy("seller_name")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    )


def top_sellers(invoices: DataFrame, sellers: DataFrame, as_of: datetime, n: int = 5) -> DataFrame:
    """The ``n`` seller names with the highest billed revenue since the start of the month.

    All branches count, blocked sellers too; sellers sharing a name merge.  Ties go to the smaller
    name and a NULL revenue ranks last.
    """
    by_name = _seller_revenue_since(invoices, sellers, month_start(as_of))
    return by_name.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("seller_name")).limit(n)


def top_seller_share(invoices: DataFrame, sellers: DataFrame, as_of: datetime, n: int = 5) -> DataFrame:
    """Each top seller's share of the top ``n`` sellers' combined revenue (not of all sales)."""
    top = top_sellers(invoices, sellers, as_of, n)
    # The window spans the n kept rows only, so a single partition is harmless here.
    total = F.sum("revenue").over(Window.partitionBy())
    return top.select("seller_name", "revenue", share_pct(F.col("revenue"), total).alias("share_pct"))


def seller_revenue_trend(invoices: DataFrame) -> DataFrame:
    """Billed revenue, invoice count and distinct customers per seller and calendar month."""
    return (
        invoices.filter(billed("status"))
        .groupBy("seller_id", month_label("issued_at").alias("period"))
        .agg(
            F.sum("total").alias("revenue"),
            F.count(F.lit(1)).alias("invoice_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def month_to_date_revenue(invoices: DataFrame, year: int, month: int, branch: int | None = 0) -> DataFrame:
    """Daily billed revenue of one calendar month with its running month-to-date total."""
    first = date(year, month, 1)
    nxt = add_months(datetime(year, month, 1), 1)
    daily = (
        _branch_filter(invoices, branch)
        .filter(billed("status") & (F.col("issued_at") >= ts_lit(first)) & (F.col("issued_at") < ts_lit(nxt)))
        .groupBy(F.col("issued_at").cast("date").alias("day"))
        .agg(F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    )
    # At most 31 rows reach this window, so one ordered partition is cheap.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "revenue", F.sum("revenue").over(running).alias("mtd_revenue"))


def revenue_yoy_growth(invoices: DataFrame, first_month: date, months: int = 12) -> DataFrame:
    """Billed revenue of each of ``months`` months against the same month a year earlier.

    Always one row per month of the range, zero-filled, built from a calendar spine.
    """
    spark = invoices.sparkSession
    start = datetime(first_month.year, first_month.month, 1)
    lo, hi = add_months(start, -12), add_months(start, months)
    monthly = (
        invoices.filter(billed("status") & (F.col("issued_at") >= ts_lit(lo)) & (F.col("issued_at") < ts_lit(hi)))
        .groupBy(F.trunc("issued_at", "month").alias("month"))
        .agg(F.sum("total").alias("revenue"))
    )
    spine = spark.range(months).select(
        F.add_months(F.lit(start.date()), F.col("id").cast("int")).alias("month")
    )
    cur = monthly.select("month", F.col("revenue").alias("cur_rev"))
    prev = monthly.select(F.add_months("month", 12).alias("month"), F.col("revenue").alias("prev_rev"))
    joined = spine.join(cur, "month", "left").join(prev, "month", "left")
    revenue = F.coalesce(F.col("cur_rev"), F.lit(0)).cast(MONEY_SUM)
    prev_rev = F.coalesce(F.col("prev_rev"), F.lit(0)).cast(MONEY_SUM)
    return joined.select(
        month_label("month").alias("period"),
        revenue.alias("revenue"),
        prev_rev.alias("prev_year_revenue"),
        pct(revenue - prev_rev, prev_rev, None).alias("yoy_pct"),
    ).orderBy("period")


BILLED_SQL = "upper(rtrim(status)) = 'F'"

MONTH_KPIS_SQL = f"""
SELECT COALESCE(SUM(CASE WHEN issued_at >= TIMESTAMP '2025-06-01' THEN total END), 0) AS revenue,
       COALESCE(SUM(CASE WHEN issued_at >= TIMESTAMP '2025-05-01'
                          AND issued_at < TIMESTAMP '2025-06-01' THEN total END), 0) AS prev_revenue,
       COUNT(CASE WHEN issued_at >= TIMESTAMP '2025-06-01' THEN 1 END) AS invoice_count,
       COUNT(DISTINCT CASE WHEN issued_at >= TIMESTAMP '2025-06-01' THEN customer_id END) AS active_customers
FROM invoices WHERE branch_id = 0 AND {BILLED_SQL}
"""

MONTH_RATIOS_SQL = f"""
WITH k AS ({MONTH_KPIS_SQL})
SELECT CASE WHEN invoice_count > 0 THEN CAST(revenue AS DOUBLE) / invoice_count ELSE 0 END AS avg_ticket,
       CASE WHEN prev_revenue > 0
            THEN CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) * 100 ELSE 0 END AS growth_pct
FROM k
"""

REVENUE_TREND_SQL = f"""
SELECT strftime(m, '%Y/%m') AS period, revenue FROM (
  SELECT date_trunc('month', issued_at) AS m, SUM(total) AS revenue
  FROM invoices WHERE branch_id = 0 AND {BILLED_SQL}
  GROUP BY 1 ORDER BY 1 DESC LIMIT 12) t
ORDER BY period
"""

TOP_SELLERS_SQL = f"""
SELECT s.seller_name, SUM(i.total) AS revenue
FROM invoices i JOIN sellers s ON s.seller_id = i.seller_id
WHERE {BILLED_SQL.replace('status', 'i.status')} AND i.issued_at >= TIMESTAMP '2025-06-01'
GROUP BY s.seller_name
ORDER BY revenue DESC NULLS LAST, s.seller_name ASC
LIMIT 5
"""

TOP_SELLER_SHARE_SQL = f"""
WITH t AS ({TOP_SELLERS_SQL})
SELECT seller_name, revenue, CAST(revenue AS DOUBLE) / SUM(CAST(revenue AS DOUBLE)) OVER () * 100 AS share_pct
FROM t
"""

SELLER_REVENUE_TREND_SQL = f"""
SELECT seller_id, strftime(issued_at, '%Y/%m') AS period, SUM(total) AS revenue,
       COUNT(*) AS invoice_count, COUNT(DISTINCT customer_id) AS customers
FROM invoices WHERE {BILLED_SQL}
GROUP BY 1, 2
"""

MONTH_TO_DATE_REVENUE_SQL = f"""
WITH d AS (
  SELECT CAST(issued_at AS DATE) AS day, COALESCE(SUM(total), 0) AS revenue
  FROM invoices
  WHERE branch_id = 0 AND {BILLED_SQL}
    AND issued_at >= TIMESTAMP '2025-06-01' AND issued_at < TIMESTAMP '2025-07-01'
  GROUP BY 1)
SELECT day, revenue, SUM(revenue) OVER (ORDER BY day) AS mtd_revenue FROM d ORDER BY day
"""

REVENUE_YOY_GROWTH_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', issued_at) AS month, SUM(total) AS revenue
  FROM invoices WHERE {BILLED_SQL} GROUP BY 1),
spine AS (
  SELECT CAST(d AS DATE) AS month
  FROM generate_series(DATE '2024-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) g(d))
SELECT strftime(s.month, '%Y/%m') AS period,
       COALESCE(c.revenue, 0) AS revenue,
       COALESCE(p.revenue, 0) AS prev_year_revenue,
       CASE WHEN COALESCE(p.revenue, 0) > 0
            THEN CAST(COALESCE(c.revenue, 0) - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) * 100 END AS yoy_pct
FROM spine s
LEFT JOIN m c ON c.month = s.month
LEFT JOIN m p ON p.month = s.month - INTERVAL 12 MONTH
ORDER BY period
"""


BRANCH_MONTHLY_REVENUE_SCHEMA = StructType([
    StructField("branch_id", IntegerType()),
    StructField("period", StringType()),
    StructField("revenue", DecimalType(28, 4)),
])


def branch_monthly_revenue(invoices: DataFrame) -> DataFrame:
    """Billed revenue per branch and calendar month over all dates, for report exports."""
    return (
        invoices.filter(billed("status"))
        .groupBy("branch_id", month_label("issued_at").alias("period"))
        .agg(F.sum("total").alias("revenue"))
    )


EXPORT_REPORT_FILES_SQL = f"""
SELECT branch_id, strftime(issued_at, '%Y/%m') AS period, SUM(total) AS revenue
FROM invoices WHERE {BILLED_SQL} GROUP BY 1, 2
"""
