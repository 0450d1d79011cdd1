"""Quota attainment per seller and product, and per seller, manufacturer and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import Period, billed
from ledgerlens.operators.products import INVOICE_KEY, billed_headers, header_lines

# Status labels of a quota: met, pending.
MET = "META BATIDA"
PENDING = "PENDENTE"


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _shortfall(quota: Column, units: Column) -> Column:
    gap = quota - units
    return F.when(gap > 0, gap).otherwise(F.lit(0))


def _status(quota: Column, units: Column) -> Column:
    return F.when(units >= quota, F.lit(MET)).otherwise(F.lit(PENDING))


def seller_product_sales(invoices: DataFrame, items: DataFrame, period: Period) -> DataFrame:
    """Units (qty + bonus, NULLs as 0) and net value per seller and product, lines on the full key."""
    headers = billed_headers(invoices, period, customers_only=False).select("seller_id", *INVOICE_KEY)
    lines = items.select(
        *INVOICE_KEY, "product_id",
        (_zero("qty") + _zero("bonus_qty")).alias("units"),
        (_zero("net_amount") - _zero("tax_st") - _zero("tax_st_res")).alias("net"),
    )
    return (
        header_lines(headers, lines, full_key=True)
        .groupBy("seller_id", "product_id")
        .agg(F.sum("units").alias("units"), F.sum("net").alias("net"))
    )


def _month_quotas(quotas: DataFrame, period: Period, seller_id: int | None) -> DataFrame:
    year, month = period.start_month
    q = quotas.filter((F.col("ref_year") == year) & (F.col("ref_month") == month) & (F.col("quota") > 0))
    return q if seller_id is None else q.filter(F.col("seller_id") == F.lit(seller_id))


def product_quota_attainment(product_quotas: DataFrame, sellers: DataFrame, products: DataFrame,
                             invoices: DataFrame, items: DataFrame, period: Period,
                             seller_id: int | None = None) -> DataFrame:
    """Each positive product quota of the period's month against the seller's billed sales.

    Sales are summed per (seller, product) before meeting the quotas, so each quota row adds its
    seller's whole sales; a repeated quota row therefore doubles its units, as the report shows.
    Quotas without sales give no row.
    """
    q = (
        _month_quotas(product_quotas, period, seller_id)
        .join(sellers.select("seller_id", "seller_name"), "seller_id")
        .join(products.select("product_id", "description"), "product_id")
    )
    sales = seller_product_sales(invoices, items, period)
    rows = (
        q.join(sales, ["seller_id", "product_id"])
        .groupBy("seller_name", "seller_id", "product_id", "description", "quota")
        .agg(F.sum("units").alias("units"), F.sum("net").alias("net_revenue"))
    )
    units = F.col("units").cast("decimal(28,4)")
    return rows.select(
        "seller_name", "seller_id", "product_id", "description", "quota",
        units.alias("units"),
        _shortfall(F.col("quota"), units).cast("decimal(29,4)").alias("shortfall"),
        _status(F.col("quota"), units).alias("status"),
        F.col("net_revenue").cast("decimal(30,4)").alias("net_revenue"),
    ).orderBy("seller_name", F.desc("net_revenue"))


def product_quota_totals(attainment: DataFrame) -> DataFrame:
    """Net value, quota and units of the attainment rows; quota and units truncated to whole numbers."""
    return attainment.agg(
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("decimal(38,4)").alias("net_revenue"),
        F.coalesce(F.sum("quota").cast("long"), F.lit(0)).alias("quota"),
        F.coalesce(F.sum("units").cast("long"), F.lit(0)).alias("units"),
    )


def manufacturer_monthly_units(invoices: DataFrame, items: DataFrame, products: DataFrame,
                               manufacturers: DataFrame, sellers: DataFrame, period: Period,
                               full_key: bool = False) -> DataFrame:
    """Billed units per month, manufacturer and seller; lines meet headers by number alone unless
    ``full_key`` asks for branch, series and number.

    A line with a NULL qty or bonus adds nothing, and units is NULL when no line adds.
    """
    headers = billed_headers(invoices, period, customers_only=False).select(
        "seller_id", *INVOICE_KEY, F.year("issued_at").alias("year"), F.month("issued_at").alias("month")
    )
    lines = items.select(*INVOICE_KEY, "product_id", (F.col("qty") + F.col("bonus_qty")).alias("units"))
    per_product = (
        header_lines(headers, lines, full_key)
        .groupBy("year", "month", "seller_id", "product_id")
        .agg(F.sum("units").alias("units"))
    )
    return (
        per_product.join(products.select("product_id", "manufacturer_id"), "product_id")
        .join(manufacturers.select("manufacturer_id", "manufacturer_name"), "manufacturer_id")
        .join(sellers.select("seller_id", "seller_name"), "seller_id")
        .groupBy("year", "month", "manufacturer_id", "manufacturer_name", "seller_id", "seller_name")
        .agg(F.sum("units").cast("decimal(29,4)").alias("units"))
    )


def manufacturer_quota_attainment(monthly_units: DataFrame, manufacturer_quotas: DataFrame,
                                  seller_id: int | None = None) -> DataFrame:
    """Monthly units matched to that month's positive manufacturer quota, one row per quota row."""
    q = manufacturer_quotas.filter(F.col("quota") > 0).select(
        "seller_id", "manufacturer_id", F.col("ref_year").alias("year"), F.col("ref_month").alias("month"), "quota"
    )
    rows = monthly_units.join(q, ["seller_id", "manufacturer_id", "year", "month"])
    if seller_id is not None:
        rows = rows.filter(F.col("seller_id") == F.lit(seller_id))
    units, quota = F.col("units"), F.col("quota")
    return rows.select(
        "year", "month", "manufacturer_id", "manufacturer_name", "seller_id", "seller_name", "units", "quota",
        _shortfall(quota, units).cast("decimal(30,4)").alias("shortfall"),
        _status(quota, units).alias("status"),
        (units.cast("double") / quota.cast("double") * F.lit(100.0)).alias("attainment_pct"),
    )


def manufacturer_quota_totals(attainment: DataFrame) -> DataFrame:
    """Units (NULLs skipped) and quota of the attainment rows, truncated to whole numbers."""
    return attainment.agg(
        F.coalesce(F.sum("units").cast("long"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("quota").cast("long"), F.lit(0)).alias("quota"),
    )


def quota_coverage(product_quotas: DataFrame, invoices: DataFrame, items: DataFrame, period: Period) -> DataFrame:
    """Every distinct positive product quota of the month with its seller's units, 0 without sales."""
    q = _month_quotas(product_quotas, period, None).select("seller_id", "product_id", "quota").distinct()
    sales = seller_product_sales(invoices, items, period).select("seller_id", "product_id", "units")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("decimal(28,4)")
    return q.join(sales, ["seller_id", "product_id"], "left").select(
        "seller_id", "product_id", "quota",
        units.alias("units"),
        _shortfall(F.col("quota"), units).cast("decimal(29,4)").alias("shortfall"),
        _status(F.col("quota"), units).alias("status"),
    )


def seller_quota_trend(product_quotas: DataFrame, invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly product-quota attainment per seller over every month that has positive quotas.

    Each distinct positive quota (seller, product, month) meets the seller's billed units of that
    product in that calendar month (lines on branch, series and number; qty + bonus with NULLs as 0;
    0 without sales).  Per seller and month: quota products, products that met their quota, quota
    and units summed, and units as a percentage of the quota.
    """
    q = product_quotas.filter(F.col("quota") > 0).select(
        "seller_id", "product_id", F.col("ref_year").alias("year"), F.col("ref_month").alias("month"), "quota"
    ).distinct()
    headers = invoices.filter(billed("status")).select(
        "seller_id", *INVOICE_KEY, F.year("issued_at").alias("year"), F.month("issued_at").alias("month")
    )
    lines = items.select(*INVOICE_KEY, "product_id", (_zero("qty") + _zero("bonus_qty")).alias("units"))
    sales = (
        header_lines(headers, lines, full_key=True)
        .groupBy("seller_id", "product_id", "year", "month")
        .agg(F.sum("units").alias("units"))
    )
    rows = q.join(sales, ["seller_id", "product_id", "year", "month"], "left").withColumn(
        "units", F.coalesce(F.col("units"), F.lit(0))
    )
    trend = rows.groupBy("seller_id", "year", "month").agg(
        F.count(F.lit(1)).alias("quota_products"),
        F.count(F.when(F.col("units") >= F.col("quota"), F.lit(1))).alias("products_met"),
        F.sum("quota").alias("quota"),
        F.sum("units").cast("decimal(38,4)").alias("units"),
    )
    return trend.withColumn("attainment_pct", F.col("units").cast("double") / F.col("quota").cast("double") * F.lit(100.0))


def manufacturer_quota_trend(manufacturer_quotas: DataFrame, sellers: DataFrame, manufacturers: DataFrame,
                             products: DataFrame, invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly manufacturer-quota attainment per seller over every month that has positive quotas.

    Lines meet invoices on the number alone, as in ``manufacturer_monthly_units``, and a line with a NULL
    qty or bonus adds nothing. Quotas without sales count in full. Only invoices of sellers and months with
    quotas reach the lines.
    """
    q = (
        manufacturer_quotas.filter(F.col("quota") > 0).distinct()
        .join(sellers.select("seller_id", "seller_name"), "seller_id")
        .join(manufacturers.select("manufacturer_id"), "manufacturer_id", "left_semi")
    )
    month = [F.year("issued_at").alias("ref_year"), F.month("issued_at").alias("ref_month")]
    headers = invoices.filter(billed("status")).select("seller_id", *INVOICE_KEY, *month)
    headers = headers.join(q.select("seller_id", "ref_year", "ref_month").distinct(), ["seller_id", "ref_year", "ref_month"], "left_semi")
    lines = items.select(*INVOICE_KEY, "product_id", (F.col("qty") + F.col("bonus_qty")).alias("units")).filter(F.col("units").isNotNull())
    keys = ["seller_id", "ref_year", "ref_month"]
    sold = header_lines(headers, lines, full_key=False).groupBy(*keys, "product_id").agg(F.sum("units").alias("units"))
    sold = sold.join(products.select("product_id", "manufacturer_id"), "product_id").groupBy(*keys, "manufacturer_id").agg(F.sum("units").alias("units"))
    rows = q.join(sold, [*keys, "manufacturer_id"], "left").withColumn("units", _zero("units"))
    trend = rows.groupBy("seller_id", "seller_name", "ref_year", "ref_month").agg(
        F.count(F.lit(1)).alias("quota_count"),
        F.count(F.when(F.col("units") >= F.col("quota"), F.lit(1))).alias("met_count"),
        F.sum("quota").alias("quota"),
        F.sum("units").cast("decimal(38,4)").alias("units"),
        F.sum(_shortfall(F.col("quota"), F.col("units"))).cast("decimal(38,4)").alias("shortfall"),
    )
    return trend.withColumn("attainment_pct", F.col("units").cast("double") / F.col("quota").cast("double") * F.lit(100.0))


BILLED_SQL = "upper(rtrim(i.status)) = 'F'"
QUOTA_PERIOD_SQL = "i.issued_at BETWEEN TIMESTAMP '2025-06-01 00:00:00' AND TIMESTAMP '2025-06-30 00:00:00'"

PRODUCT_QUOTA_TOTALS_SQL = f"""
WITH targets AS (
  SELECT seller_id, product_id, quota, COUNT(*) AS copies FROM product_quotas
  WHERE ref_year = 2025 AND ref_month = 6 AND quota > 0
    AND seller_id IN (SELECT seller_id FROM sellers) AND product_id IN (SELECT product_id FROM products)
  GROUP BY ALL),
sold AS (
  SELECT i.seller_id, l.product_id, SUM(COALESCE(l.qty, 0) + COALESCE(l.bonus_qty, 0)) AS units,
         SUM(COALESCE(l.net_amount, 0) - COALESCE(l.tax_st, 0) - COALESCE(l.tax_st_res, 0)) AS net
  FROM invoice_items l JOIN invoices i USING (branch_id, series, invoice_no)
  WHERE {BILLED_SQL} AND {QUOTA_PERIOD_SQL} GROUP BY ALL)
SELECT COALESCE(SUM(net * copies), 0) AS net_revenue,
       CAST(COALESCE(trunc(SUM(quota)), 0) AS BIGINT) AS quota,
       CAST(COALESCE(trunc(SUM(units * copies)), 0) AS BIGINT) AS units
FROM targets JOIN sold USING (seller_id, product_id)
"""

QUOTA_COVERAGE_SQL = f"""
WITH q AS (SELECT DISTINCT seller_id, product_id, quota FROM product_quotas
           WHERE ref_year = 2025 AND ref_month = 6 AND quota > 0),
s AS (
  SELECT i.seller_id, it.product_id, SUM(COALESCE(it.qty, 0) + COALESCE(it.bonus_qty, 0)) AS units
  FROM invoices i
  JOIN invoice_items it ON it.branch_id = i.branch_id AND it.series = i.series AND it.invoice_no = i.invoice_no
  WHERE {BILLED_SQL} AND {QUOTA_PERIOD_SQL}
  GROUP BY 1, 2)
SELECT q.seller_id, q.product_id, q.quota, COALESCE(s.units, 0) AS units,
       GREATEST(q.quota - COALESCE(s.units, 0), 0) AS shortfall,
       CASE WHEN COALESCE(s.units, 0) >= q.quota THEN 'META BATIDA' ELSE 'PENDENTE' END AS status
FROM q LEFT JOIN s ON s.seller_id = q.seller_id AND s.product_id = q.product_id
"""

SELLER_QUOTA_TREND_SQL = """
WITH q AS (SELECT DISTINCT seller_id, product_id, ref_year AS year, ref_month AS month, quota
           FROM product_quotas WHERE quota > 0),
s AS (
  SELECT i.seller_id, it.product_id, CAST(year(i.issued_at) AS INTEGER) AS year,
         CAST(month(i.issued_at) AS INTEGER) AS month,
         SUM(COALESCE(it.qty, 0) + COALESCE(it.bonus_qty, 0)) AS units
  FROM invoices i
  JOIN invoice_items it ON it.branch_id = i.branch_id AND it.series = i.series AND it.invoice_no = i.invoice_no
  WHERE upper(rtrim(i.status)) = 'F'
  GROUP BY 1, 2, 3, 4),
r AS (SELECT q.*, COALESCE(s.units, 0) AS units FROM q
      LEFT JOIN s ON s.seller_id = q.seller_id AND s.product_id = q.product_id AND s.year = q.year AND s.month = q.month)
SELECT seller_id, year, month, COUNT(*) AS quota_products, COUNT(*) FILTER (WHERE units >= quota) AS products_met,
       SUM(quota) AS quota, SUM(units) AS units, CAST(SUM(units) AS DOUBLE) / CAST(SUM(quota) AS DOUBLE) * 100 AS attainment_pct
FROM r GROUP BY 1, 2, 3
"""

MANUFACTURER_QUOTA_TREND_SQL = """
WITH q AS (SELECT DISTINCT * FROM manufacturer_quotas WHERE quota > 0 AND manufacturer_id IN (SELECT manufacturer_id FROM manufacturers)),
sold AS (
  SELECT i.seller_id, p.manufacturer_id, year(i.issued_at) AS ref_year, month(i.issued_at) AS ref_month, SUM(l.qty + l.bonus_qty) AS units
  FROM invoice_items l JOIN products p USING (product_id) JOIN invoices i ON i.invoice_no = l.invoice_no
  WHERE upper(rtrim(i.status)) = 'F' GROUP BY ALL),
r AS (SELECT q.*, COALESCE(sold.units, 0) AS units FROM q LEFT JOIN sold USING (seller_id, manufacturer_id, ref_year, ref_month))
SELECT r.seller_id, s.seller_name, ref_year, ref_month, COUNT(*) AS quota_count, COUNT(*) FILTER (WHERE units >= quota) AS met_count,
       SUM(quota) AS quota, SUM(units) AS units, SUM(GREATEST(quota - units, 0)) AS shortfall,
       CAST(SUM(units) AS DOUBLE) / CAST(SUM(quota) AS DOUBLE) * 100 AS attainment_pct
FROM r JOIN sellers s USING (seller_id) GROUP BY ALL
"""
