"""Refresh jobs: several related outputs computed and written together.

Each job writes its outputs as Parquet under ``output_dir`` (replacing earlier runs) and returns
its main result read back from what was written.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import billed, customer_period, day_period, days_between, pct, safe_ratio, ts_lit
from ledgerlens.operators import channels, customers, quotas, revenue, sellers
from ledgerlens.settings import ReportRequest, ReportSettings
from ledgerlens.sources.files import write_report


def _write(df: DataFrame, output_dir: str, name: str) -> str:
    return write_report(df, os.path.join(output_dir, name), "parquet")


def dashboard_job(spark: SparkSession, tables: Mapping[str, DataFrame], settings: ReportSettings,
                  output_dir: str) -> DataFrame:
    """Month KPIs with average ticket and growth, plus the revenue trend and top-seller shares."""
    inv = tables["invoices"]
    kpis = revenue.month_kpis(inv, settings.as_of, settings.main_branch)
    row = kpis.select(
        "*",
        safe_ratio(F.col("revenue"), F.col("invoice_count")).alias("avg_ticket"),
        pct(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("growth_pct"),
    )
    _write(revenue.revenue_trend(inv, 12, settings.main_branch), output_dir, "revenue_trend")
    _write(revenue.top_seller_share(inv, tables["sellers"], settings.as_of), output_dir, "top_sellers")
    path = _write(row, output_dir, "kpis")
    return spark.read.parquet(path)


def customer_overview_job(spark: SparkSession, tables: Mapping[str, DataFrame], settings: ReportSettings,
                          output_dir: str) -> DataFrame:
    """Active, new and inactive customers and the average ticket, plus trend and ranking outputs."""
    inv, period, branch = tables["invoices"], settings.customer_period, settings.main_branch
    # One pass: per customer first, last and in-period figures, then one row over customers.
    rows = inv.filter(billed("status"))
    if branch is not None:
        rows = rows.filter(F.col("branch_id") == F.lit(branch))
    inside = period.contains("issued_at")
    per_customer = rows.groupBy("customer_id").agg(
        F.min("issued_at").alias("first_at"),
        F.max("issued_at").alias("last_at"),
        F.max(F.when(inside, F.lit(1))).alias("active"),
        F.sum(F.when(inside, F.col("total"))).alias("period_total"),
        F.count(F.when(inside, F.col("total"))).alias("period_totals"),
    )
    row = per_customer.agg(
        F.count(F.when((F.col("active") == 1) & F.col("customer_id").isNotNull(), F.lit(1))).alias("active_customers"),
        F.count(F.when(period.contains("first_at"), F.lit(1))).alias("new_customers"),
        F.count(F.when(days_between(ts_lit(settings.as_of), F.col("last_at")) > settings.inactive_days,
                       F.lit(1))).alias("inactive_customers"),
        safe_ratio(F.sum("period_total"), F.sum("period_totals")).alias("avg_ticket"),
    )
    _write(customers.active_customer_trend(inv, period), output_dir, "active_customer_trend")
    _write(customers.top_customers(inv, tables["customers"], period), output_dir, "top_customers")
    _write(customers.bottom_customers(inv, tables["customers"], period), output_dir, "bottom_customers")
    _write(sellers.active_sellers(tables["sellers"]), output_dir, "active_sellers")
    return spark.read.parquet(_write(row, output_dir, "overview"))


def channel_comparison_job(spark: SparkSession, tables: Mapping[str, DataFrame], settings: ReportSettings,
                           output_dir: str) -> DataFrame:
    """The channel comparison rows and the list of sellers with orders offered as a filter."""
    rows = channels.channel_comparison(
        tables["sales_orders"], settings.channel_period, settings.seller_id, settings.main_branch
    )
    _write(sellers.sellers_with_orders(tables["sellers"], tables["sales_orders"]), output_dir, "sellers_with_orders")
    return spark.read.parquet(_write(rows, output_dir, "channel_comparison"))


def product_quota_job(spark: SparkSession, tables: Mapping[str, DataFrame], settings: ReportSettings,
                      output_dir: str) -> DataFrame:
    """Product quota attainment rows and their totals row."""
    rows = quotas.product_quota_attainment(
        tables["product_quotas"], tables["sellers"], tables["products"], tables["invoices"],
        tables["invoice_items"], settings.channel_period, settings.seller_id,
    )
    path = _write(rows, output_dir, "attainment")
    written = spark.read.parquet(path)
    _write(quotas.product_quota_totals(written), output_dir, "totals")
    return written.orderBy("seller_name", F.desc("net_revenue"))


def manufacturer_quota_job(spark: SparkSession, tables: Mapping[str, DataFrame], settings: ReportSettings,
                           output_dir: str) -> DataFrame:
    """Manufacturer quota attainment rows and their totals row."""
    monthly = quotas.manufacturer_monthly_units(
        tables["invoices"], tables["invoice_items"], tables["products"], tables["manufacturers"],
        tables["sellers"], settings.channel_period,
    )
    rows = quotas.manufacturer_quota_attainment(monthly, tables["manufacturer_quotas"], settings.seller_id)
    written = spark.read.parquet(_write(rows, output_dir, "attainment"))
    _write(quotas.manufacturer_quota_totals(written), output_dir, "totals")
    return written


def report_requests_job(spark: SparkSession, tables: Mapping[str, DataFrame], requests: Sequence[ReportRequest],
                        output_dir: str, branch: int | None = 0) -> DataFrame:
    """Customer search and channel comparison for each request, numbered from 1, in one run."""
    found, compared = [], []
    for k, asked in enumerate(requests, 1):
        number = F.lit(k).alias("request")
        rows = customers.customer_search(
            tables["invoices"], tables["customers"], tables["customer_sellers"], tables["sellers"],
            customer_period(asked.first, asked.last), asked.term, asked.seller_id,
        )
        found.append(rows.select(number, "*"))
        rows = channels.channel_comparison(tables["sales_orders"], day_period(asked.first, asked.last), asked.seller_id, branch)
        compared.append(rows.select(number, "*"))
    _write(reduce(DataFrame.unionByName, compared), output_dir, "channel_comparison")
    return spark.read.parquet(_write(reduce(DataFrame.unionByName, found), output_dir, "customers"))


DASHBOARD_JOB_SQL = f"""
WITH k AS ({revenue.MONTH_KPIS_SQL}), r AS ({revenue.MONTH_RATIOS_SQL})
SELECT k.revenue, k.prev_revenue, k.invoice_count, k.active_customers, r.avg_ticket, r.growth_pct FROM k, r
"""

CUSTOMER_OVERVIEW_JOB_SQL = f"""
WITH a AS ({customers.ACTIVE_CUSTOMER_COUNT_SQL}), n AS ({customers.NEW_CUSTOMER_COUNT_SQL}),
     i AS ({customers.INACTIVE_CUSTOMER_COUNT_SQL}), t AS ({customers.AVERAGE_TICKET_SQL})
SELECT a.active_customers, n.new_customers, i.inactive_customers, t.avg_ticket FROM a, n, i, t
"""

CHANNEL_COMPARISON_SQL = channels.CHANNEL_COMPARISON_SQL
