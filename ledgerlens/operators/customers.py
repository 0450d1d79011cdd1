"""Customer portfolio: activity counts, rankings, search, lifecycle and RFM scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import Period, billed, days_between, month_label, pct, safe_ratio, ts_lit
from ledgerlens.functions.dates import add_months
from ledgerlens.functions.ranking import global_position
from ledgerlens.sources.storage import ensure_checkpoint_dir

MONEY_SUM = "decimal(28,4)"
PURCHASE_BANDS = (0, 1_000, 10_000, 100_000, 1_000_000)


def _branch(df: DataFrame, branch: int | None) -> DataFrame:
    return df if branch is None else df.filter(F.col("branch_id") == F.lit(branch))


def _billed_in(invoices: DataFrame, period: Period, branch: int | None = None) -> DataFrame:
    return _branch(invoices, branch).filter(billed("status") & period.contains("issued_at"))


def active_customer_count(invoices: DataFrame, period: Period, branch: int | None = 0) -> DataFrame:
    """Distinct customers billed in the period."""
    return _billed_in(invoices, period, branch).agg(
        F.count_distinct("customer_id").alias("active_customers")
    )


def first_and_last_purchase(invoices: DataFrame, branch: int | None = 0) -> DataFrame:
    """Earliest and latest billed invoice per customer, over all dates (NULL id is one customer)."""
    return (
        _branch(invoices, branch)
        .filter(billed("status"))
        .groupBy("customer_id")
        .agg(F.min("issued_at").alias("first_at"), F.max("issued_at").alias("last_at"))
    )


def new_customer_count(invoices: DataFrame, period: Period, branch: int | None = 0) -> DataFrame:
    """Customers whose first billed invoice ever, at the branch, falls in the period."""
    firsts = first_and_last_purchase(invoices, branch)
    return firsts.agg(F.count(F.when(period.contains("first_at"), F.lit(1))).alias("new_customers"))


def _inactive(last: DataFrame, as_of: datetime, days: int) -> DataFrame:
    gap = days_between(ts_lit(as_of), F.col("last_at"))
    return last.withColumn("days_inactive", gap).filter(F.col("days_inactive") > days)


def inactive_customer_count(invoices: DataFrame, as_of: datetime, days: int = 90,
                            branch: int | None = 0) -> DataFrame:
    """Customers whose latest billed invoice is more than ``days`` calendar days before ``as_of``."""
    last = first_and_last_purchase(invoices, branch)
    return _inactive(last, as_of, days).agg(F.count(F.lit(1)).alias("inactive_customers"))


def inactive_customer_list(invoices: DataFrame, customers: DataFrame, as_of: datetime,
                           days: int = 90, branch: int | None = 0) -> DataFrame:
    """The inactive customers themselves, with their last purchase time and name."""
    last = first_and_last_purchase(invoices.filter(F.col("customer_id").isNotNull()), branch)
    gone = _inactive(last, as_of, days)
    return gone.join(customers.select("customer_id", "customer_name"), "customer_id", "left").select(
        "customer_id", "customer_name", F.col("last_at").alias("last_invoice_at"),
        F.col("days_inactive").cast("int").alias("days_inactive"),
    )


def average_ticket(invoices: DataFrame, period: Period, branch: int | None = 0) -> DataFrame:
    """Mean of the non-NULL billed invoice totals in the period, 0 without any."""
    return _billed_in(invoices, period, branch).agg(
        safe_ratio(F.sum("total"), F.count("total")).alias("avg_ticket")
    )


def active_customer_trend(invoices: DataFrame, period: Period, months_back: int = 12) -> DataFrame:
    """Distinct billed customers per month, from ``months_back`` months before the period to its end."""
    span = Period(add_months(period.start, -months_back), period.end)
    return (
        _billed_in(invoices, span)
        .groupBy(month_label("issued_at").alias("period"))
        .agg(F.count_distinct("customer_id").alias("active_customers"))
        .orderBy("period")
    )


def customer_revenue(invoices: DataFrame, customers: DataFrame, period: Period) -> DataFrame:
    """Billed revenue per known customer in the period, kept when positive."""
    per_customer = (
        _billed_in(invoices, period)
        .groupBy("customer_id")
        .agg(F.sum("total").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    return per_customer.join(customers.select("customer_id", "customer_name"), "customer_id").select(
        "customer_id", "customer_name", "revenue"
    )


def top_customers(invoices: DataFrame, customers: DataFrame, period: Period, n: int = 10) -> DataFrame:
    """The ``n`` highest customers by revenue; ties go to the smaller id."""
    return customer_revenue(invoices, customers, period).orderBy(F.desc("revenue"), "customer_id").limit(n)


def bottom_customers(invoices: DataFrame, customers: DataFrame, period: Period, n: int = 10) -> DataFrame:
    """The ``n`` lowest customers with positive revenue, the ones at risk; ties go to the smaller id."""
    return customer_revenue(invoices, customers, period).orderBy("revenue", "customer_id").limit(n)


def customer_search(invoices: DataFrame, customers: DataFrame, customer_sellers: DataFrame,
                    sellers: DataFrame, period: Period, term: str | None = None,
                    seller_id: int | None = None, n: int = 50) -> DataFrame:
    """Customers whose id or name contains ``term`` (ignoring case), with each assigned seller.

    In ``term``, ``%`` stands for any text and ``_`` for any character; a backslash is itself. A ``seller_id`` that names no
    seller gives no rows.

    Every bridge row adds the customer's whole period revenue again, as the portfolio screen
    shows it; customers without sales show 0 and customers without a seller a NULL name.
    """
    found = customers.select("customer_id", "customer_name", "tax_id")
    if term:
        literal = term.lower().replace("\\", "\\\\")
        pattern = f"%{literal}%"
        found = found.filter(
            F.lower(F.col("customer_id").cast("string")).like(pattern)
            | F.coalesce(F.lower(F.col("customer_name")).like(pattern), F.lit(False))
        )
    bridge = customer_sellers.select("tax_id", F.col("seller_id").alias("bridge_seller"))
    with_seller = found.join(bridge, "tax_id", "left").join(
        sellers.select(F.col("seller_id").alias("bridge_seller"), "seller_id", "seller_name"), "bridge_seller", "left"
    )
    if seller_id is not None:
        with_seller = with_seller.filter(F.col("seller_id") == F.lit(seller_id))
    # Only the matched customers' invoices are aggregated.
    revenue = (
        _billed_in(invoices, period)
        .join(found.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.sum(F.coalesce(F.col("total"), F.lit(0))).alias("customer_revenue"))
    )
    rows = (
        with_seller.join(revenue, "customer_id", "left")
        .groupBy("customer_id", "customer_name", "seller_name")
        .agg(F.sum(F.coalesce(F.col("customer_revenue"), F.lit(0))).cast(MONEY_SUM).alias("revenue"))
    )
    return rows.orderBy(F.desc("revenue"), "customer_id", F.asc_nulls_first("seller_name")).limit(n)


def customer_purchase_bands(invoices: DataFrame, customers: DataFrame, period: Period,
                            bounds: tuple[int, ...] = PURCHASE_BANDS) -> DataFrame:
    """How many known customers with positive period revenue fall in each band, and what they bought.

    A band runs from its lower bound up to the next one. Every band has a row; empty ones hold zeros.
    """
    revenue = customer_revenue(invoices, customers, period).select("revenue")
    measures = []
    for k, low in enumerate(bounds):
        inside = F.col("revenue") >= low
        if k + 1 < len(bounds):
            inside = inside & (F.col("revenue") < bounds[k + 1])
        measures += [F.count(F.when(inside, 1)).alias(f"n_{k}"), F.sum(F.when(inside, F.col("revenue"))).alias(f"revenue_{k}")]
    row = revenue.agg(F.count(F.lit(1)).alias("everyone"), *measures)
    bands = [
        F.struct(
            F.lit(low).cast("long").alias("band_from"),
            F.col(f"n_{k}").alias("customer_count"),
            F.coalesce(F.col(f"revenue_{k}"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
            pct(F.col(f"n_{k}"), F.col("everyone")).alias("customer_pct"),
        )
        for k, low in enumerate(bounds)
    ]
    return row.select(F.inline(F.array(*bands)))


def customer_profile(customers: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Name and credit limit as stored; an unknown id gives no row."""
    out = customers.select("customer_id", "customer_name", "credit_limit")
    return out if customer_id is None else out.filter(F.col("customer_id") == F.lit(customer_id))


def customer_recent_months(invoices: DataFrame, customers: DataFrame, as_of: datetime,
                           n: int = 3, customer_id: int | None = None) -> DataFrame:
    """Each customer's latest ``n`` months of billed revenue since ``as_of`` minus ``n`` months.

    The cutoff keeps the time of day, and there is no upper bound, so a fourth partial month can
    appear and is dropped by the per-customer top-n.
    """
    cutoff = add_months(as_of, -n)
    rows = invoices.filter(billed("status") & (F.col("issued_at") >= ts_lit(cutoff)))
    if customer_id is not None:
        rows = rows.filter(F.col("customer_id") == F.lit(customer_id))
    monthly = (
        rows.join(customers.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id", F.year("issued_at").alias("year"), F.month("issued_at").alias("month"))
        .agg(F.sum("total").alias("revenue"))
    )
    latest = Window.partitionBy("customer_id").orderBy(F.desc("year"), F.desc("month"))
    return monthly.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") <= n).drop("_rn")


def customer_period_summary(invoices: DataFrame, customers: DataFrame, period: Period,
                            as_of: datetime, customer_id: int | None = None) -> DataFrame:
    """Per customer: distinct invoice numbers, revenue, days since the last purchase, average ticket."""
    base = customers.select("customer_id")
    if customer_id is not None:
        base = base.filter(F.col("customer_id") == F.lit(customer_id))
    stats = (
        _billed_in(invoices, period)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("invoice_no").alias("invoice_count"),
            F.sum("total").alias("revenue"),
            F.max("issued_at").alias("last_at"),
        )
    )
    j = base.join(stats, "customer_id", "left")
    count = F.coalesce(F.col("invoice_count"), F.lit(0))
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM)
    return j.select(
        "customer_id",
        count.alias("invoice_count"),
        revenue.alias("revenue"),
        F.coalesce(days_between(ts_lit(as_of), F.col("last_at")), F.lit(0)).cast("int").alias("days_since_last"),
        safe_ratio(revenue, count).alias("avg_ticket"),
    )


def customer_monthly_revenue(invoices: DataFrame, customers: DataFrame, period: Period,
                             customer_id: int | None = None) -> DataFrame:
    """Billed revenue per known customer and calendar month in the period."""
    rows = _billed_in(invoices, period)
    if customer_id is not None:
        rows = rows.filter(F.col("customer_id") == F.lit(customer_id))
    return (
        rows.join(customers.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id", month_label("issued_at").alias("period"))
        .agg(F.sum("total").alias("revenue"))
        .orderBy("customer_id", "period")
    )


def cohort_retention(invoices: DataFrame, before: datetime) -> DataFrame:
    """Share of each first-purchase-month cohort that buys again k months later."""
    active = (
        invoices.filter(billed("status") & F.col("customer_id").isNotNull() & (F.col("issued_at") < ts_lit(before)))
        .select("customer_id", F.trunc("issued_at", "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        month_label("cohort_month").alias("cohort"),
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_rfm_scores(invoices: DataFrame, as_of: datetime) -> DataFrame:
    """Recency, frequency and monetary value of every buying customer, with 1-5 quintile scores.

    A customer at position p of n in a sort gets ceil(5p/n); positions are exact and computed
    without pulling all customers into one task (see :func:`global_position`).
    """
    rfm = (
        invoices.filter(billed("status") & F.col("customer_id").isNotNull() & (F.col("issued_at") <= ts_lit(as_of)))
        .groupBy("customer_id")
        .agg(
            days_between(ts_lit(as_of), F.max("issued_at")).cast("int").alias("recency_days"),
            F.count_distinct("branch_id", "series", "invoice_no").alias("frequency"),
            F.sum(F.coalesce(F.col("total"), F.lit(0))).cast(MONEY_SUM).alias("monetary"),
        )
    )
    ensure_checkpoint_dir(invoices.sparkSession)
    rfm = rfm.checkpoint(eager=True)
    n = max(rfm.count(), 1)
    scored = rfm
    for name, order in (
        ("r_score", [F.desc("recency_days"), F.asc("customer_id")]),
        ("f_score", [F.asc("frequency"), F.asc("customer_id")]),
        ("m_score", [F.asc("monetary"), F.asc("customer_id")]),
    ):
        scored = global_position(scored, order, name=name)

    def quintile(position: str):
        return F.ceil(F.lit(5) * F.col(position) / F.lit(n)).cast("int").alias(position)

    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        quintile("r_score"), quintile("f_score"), quintile("m_score"),
    )


def customer_reactivation(invoices: DataFrame, customers: DataFrame, period: Period, days: int = 90) -> DataFrame:
    """Customers who came back in the period after more than ``days`` days without a billed purchase.

    One row per customer with its first such return in the period: the purchase day, the day
    of the purchase before it and the gap in days.  Invoices are first reduced to distinct
    purchase days per customer, so even the busiest customer's window spans at most one row per
    calendar day.
    """
    purchase_days = (
        invoices.filter(billed("status") & F.col("customer_id").isNotNull() & (F.col("issued_at") <= ts_lit(period.end)))
        .select("customer_id", F.col("issued_at").cast("date").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = purchase_days.withColumn("previous_day", F.lag("day").over(w)).filter(
        (F.col("day") >= F.lit(period.start.date())) & F.col("previous_day").isNotNull()
        & (F.datediff("day", "previous_day") > days)
    )
    first = Window.partitionBy("customer_id").orderBy("day")
    returns = gaps.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1)
    return returns.join(customers.select("customer_id", "customer_name"), "customer_id", "left").select(
        "customer_id", "customer_name", F.col("day").alias("returned_on"), "previous_day",
        F.datediff("day", "previous_day").alias("gap_days"),
    )


BILLED_SQL = "upper(rtrim(status)) = 'F'"
PERIOD_SQL = "issued_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:00'"

ACTIVE_CUSTOMER_COUNT_SQL = f"""
SELECT COUNT(DISTINCT customer_id) AS active_customers
FROM invoices WHERE branch_id = 0 AND {BILLED_SQL} AND {PERIOD_SQL}
"""

NEW_CUSTOMER_COUNT_SQL = f"""
SELECT COUNT(*) AS new_customers FROM (
  SELECT customer_id, MIN(issued_at) AS first_at FROM invoices
  WHERE branch_id = 0 AND {BILLED_SQL} GROUP BY customer_id) t
WHERE first_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:00'
"""

INACTIVE_CUSTOMER_COUNT_SQL = f"""
SELECT COUNT(*) AS inactive_customers FROM (
  SELECT customer_id, MAX(issued_at) AS last_at FROM invoices
  WHERE branch_id = 0 AND {BILLED_SQL} GROUP BY customer_id) t
WHERE date_diff('day', CAST(last_at AS DATE), DATE '2025-06-20') > 90
"""

INACTIVE_CUSTOMER_LIST_SQL = f"""
SELECT t.customer_id, c.customer_name, t.last_at AS last_invoice_at,
       CAST(date_diff('day', CAST(t.last_at AS DATE), DATE '2025-06-20') AS INTEGER) AS days_inactive
FROM (SELECT customer_id, MAX(issued_at) AS last_at FROM invoices
      WHERE branch_id = 0 AND customer_id IS NOT NULL AND {BILLED_SQL} GROUP BY customer_id) t
LEFT JOIN customers c ON c.customer_id = t.customer_id
WHERE date_diff('day', CAST(t.last_at AS DATE), DATE '2025-06-20') > 90
"""

AVERAGE_TICKET_SQL = f"""
SELECT CASE WHEN COUNT(total) > 0 THEN CAST(SUM(total) AS DOUBLE) / COUNT(total) ELSE 0 END AS avg_ticket
FROM invoices WHERE branch_id = 0 AND {BILLED_SQL} AND {PERIOD_SQL}
"""

ACTIVE_CUSTOMER_TREND_SQL = f"""
SELECT strftime(issued_at, '%Y/%m') AS period, COUNT(DISTINCT customer_id) AS active_customers
FROM invoices
WHERE {BILLED_SQL} AND issued_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:00'
GROUP BY 1 ORDER BY 1
"""

CUSTOMER_REVENUE_SQL = f"""
SELECT c.customer_id, c.customer_name, SUM(i.total) AS revenue
FROM invoices i JOIN customers c ON c.customer_id = i.customer_id
WHERE {BILLED_SQL.replace('status', 'i.status')} AND {PERIOD_SQL}
GROUP BY c.customer_id, c.customer_name
HAVING SUM(i.total) > 0
"""

TOP_CUSTOMERS_SQL = f"""
{CUSTOMER_REVENUE_SQL} ORDER BY revenue DESC, customer_id LIMIT 10
"""

BOTTOM_CUSTOMERS_SQL = f"""
{CUSTOMER_REVENUE_SQL} ORDER BY revenue ASC, customer_id LIMIT 10
"""

CUSTOMER_PROFILE_SQL = "SELECT customer_id, customer_name, credit_limit FROM customers"

CUSTOMER_RECENT_MONTHS_SQL = f"""
WITH m AS (
  SELECT i.customer_id, CAST(year(i.issued_at) AS INTEGER) AS year, CAST(month(i.issued_at) AS INTEGER) AS month,
         SUM(i.total) AS revenue
  FROM invoices i
  WHERE {BILLED_SQL.replace('status', 'i.status')} AND i.issued_at >= TIMESTAMP '2025-03-20 12:00:00'
    AND i.customer_id IN (SELECT customer_id FROM customers)
  GROUP BY 1, 2, 3)
SELECT customer_id, year, month, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY year DESC, month DESC) AS rn FROM m) t
WHERE rn <= 3
"""

CUSTOMER_PERIOD_SUMMARY_SQL = f"""
SELECT c.customer_id,
       COALESCE(t.invoice_count, 0) AS invoice_count,
       COALESCE(t.revenue, 0) AS revenue,
       CAST(COALESCE(date_diff('day', CAST(t.last_at AS DATE), DATE '2025-06-20'), 0) AS INTEGER) AS days_since_last,
       CASE WHEN COALESCE(t.invoice_count, 0) > 0
            THEN CAST(COALESCE(t.revenue, 0) AS DOUBLE) / t.invoice_count ELSE 0 END AS avg_ticket
FROM customers c
LEFT JOIN (
  SELECT customer_id, COUNT(DISTINCT invoice_no) AS invoice_count, SUM(total) AS revenue, MAX(issued_at) AS last_at
  FROM invoices WHERE {BILLED_SQL} AND {PERIOD_SQL} GROUP BY customer_id) t
ON t.customer_id = c.customer_id
"""

CUSTOMER_MONTHLY_REVENUE_SQL = f"""
SELECT i.customer_id, strftime(i.issued_at, '%Y/%m') AS period, SUM(i.total) AS revenue
FROM invoices i
WHERE {BILLED_SQL.replace('status', 'i.status')} AND {PERIOD_SQL}
  AND i.customer_id IN (SELECT customer_id FROM customers)
GROUP BY 1, 2 ORDER BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', issued_at) AS month FROM invoices
  WHERE customer_id IS NOT NULL AND {BILLED_SQL} AND issued_at < TIMESTAMP '2025-07-01 00:00:00'),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT strftime(c.cohort_month, '%Y/%m') AS cohort,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       COUNT(*) AS customers, s.cohort_size,
       CAST(COUNT(*) AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, a.month, s.cohort_size
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH r AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(MAX(issued_at) AS DATE), DATE '2025-06-20') AS INTEGER) AS recency_days,
         COUNT(DISTINCT (branch_id, series, invoice_no)) AS frequency,
         SUM(COALESCE(total, 0)) AS monetary
  FROM invoices
  WHERE customer_id IS NOT NULL AND {BILLED_SQL} AND issued_at <= TIMESTAMP '2025-06-20 12:00:00'
  GROUP BY customer_id),
n AS (SELECT COUNT(*) AS n FROM r)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(ceil(5.0 * row_number() OVER (ORDER BY recency_days DESC, customer_id) / n) AS INTEGER) AS r_score,
  CAST(ceil(5.0 * row_number() OVER (ORDER BY frequency, customer_id) / n) AS INTEGER) AS f_score,
  CAST(ceil(5.0 * row_number() OVER (ORDER BY monetary, customer_id) / n) AS INTEGER) AS m_score
FROM r, n
"""

CUSTOMER_REACTIVATION_SQL = f"""
WITH d AS (
  SELECT DISTINCT customer_id, CAST(issued_at AS DATE) AS day FROM invoices
  WHERE customer_id IS NOT NULL AND {BILLED_SQL} AND issued_at <= TIMESTAMP '2025-06-30 23:59:00'),
g AS (
  SELECT customer_id, day, lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS previous_day FROM d),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS rn FROM g
  WHERE day >= DATE '2025-01-01' AND previous_day IS NOT NULL AND date_diff('day', previous_day, day) > 90)
SELECT r.customer_id, c.customer_name, r.day AS returned_on, r.previous_day,
       CAST(date_diff('day', r.previous_day, r.day) AS INTEGER) AS gap_days
FROM r LEFT JOIN customers c ON c.customer_id = r.customer_id
WHERE rn = 1
"""

CUSTOMER_PURCHASE_BANDS_SQL = """
WITH r AS (
  SELECT customer_id, SUM(total) AS revenue FROM invoices
  WHERE upper(rtrim(status)) = 'F' AND customer_id IN (SELECT customer_id FROM customers)
    AND issued_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:00'
  GROUP BY 1 HAVING SUM(total) > 0),
b(band_from, band_to) AS (VALUES (0, 1000), (1000, 10000), (10000, 100000), (100000, 1000000), (1000000, NULL))
SELECT CAST(b.band_from AS BIGINT) AS band_from, COUNT(r.revenue) AS customer_count, COALESCE(SUM(r.revenue), 0) AS revenue,
       COALESCE(100.0 * COUNT(r.revenue) / NULLIF((SELECT COUNT(*) FROM r), 0), 0)::DOUBLE AS customer_pct
FROM b LEFT JOIN r ON r.revenue >= b.band_from AND (b.band_to IS NULL OR r.revenue < b.band_to)
GROUP BY 1
"""
