"""Runnable reports: each binds the Parquet tables in ``source_dir`` and the extract's settings.

Every function takes ``(spark, source_dir)`` and returns the report's lazy DataFrame; nothing is
collected.  Pass other settings by calling the operators in ``ledgerlens.operators`` directly.
"""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import (
    approx,
    assortment,
    audits,
    baskets,
    channels,
    credit,
    customers,
    models,
    orders,
    products,
    quotas,
    revenue,
    sellers,
)
from ledgerlens.plans import jobs
from ledgerlens.settings import EXTRACT_REQUESTS
from ledgerlens.settings import EXTRACT_SETTINGS as S
from ledgerlens.sources import checks, curated, files, load_tables
from ledgerlens.sources.storage import job_folder
from ledgerlens.streaming import jobs as sjobs


def _t(spark: SparkSession, source_dir: str):
    return load_tables(spark, source_dir)


# Revenue -------------------------------------------------------------------------------------

def month_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.month_kpis(_t(spark, source_dir)["invoices"], S.as_of, S.main_branch)


def month_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.month_ratios(_t(spark, source_dir)["invoices"], S.as_of, S.main_branch)


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_trend(_t(spark, source_dir)["invoices"], 12, S.main_branch)


def top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return revenue.top_sellers(t["invoices"], t["sellers"], S.as_of)


def top_seller_share(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return revenue.top_seller_share(t["invoices"], t["sellers"], S.as_of)


def seller_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.seller_revenue_trend(_t(spark, source_dir)["invoices"])


def month_to_date_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.month_to_date_revenue(_t(spark, source_dir)["invoices"], S.as_of.year, S.as_of.month, S.main_branch)


def revenue_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_yoy_growth(_t(spark, source_dir)["invoices"], date(2024, 7, 1), 12)


# Sellers -------------------------------------------------------------------------------------

def active_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers.active_sellers(_t(spark, source_dir)["sellers"])


def sellers_with_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sellers.sellers_with_orders(t["sellers"], t["sales_orders"])


def seller_portfolio_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sellers.seller_portfolio_leakage(t["invoices"], t["customers"], t["customer_sellers"], S.customer_period)


# Customer portfolio --------------------------------------------------------------------------

def active_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.active_customer_count(_t(spark, source_dir)["invoices"], S.customer_period, S.main_branch)


def new_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.new_customer_count(_t(spark, source_dir)["invoices"], S.customer_period, S.main_branch)


def inactive_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.inactive_customer_count(_t(spark, source_dir)["invoices"], S.as_of, S.inactive_days, S.main_branch)


def inactive_customer_list(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.inactive_customer_list(t["invoices"], t["customers"], S.as_of, S.inactive_days, S.main_branch)


def average_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.average_ticket(_t(spark, source_dir)["invoices"], S.customer_period, S.main_branch)


def active_customer_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.active_customer_trend(_t(spark, source_dir)["invoices"], S.customer_period)


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.customer_revenue(t["invoices"], t["customers"], S.customer_period)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.top_customers(t["invoices"], t["customers"], S.customer_period)


def bottom_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.bottom_customers(t["invoices"], t["customers"], S.customer_period)


def customer_search(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.customer_search(
        t["invoices"], t["customers"], t["customer_sellers"], t["sellers"], S.customer_period,
        term=S.search_term, seller_id=S.seller_id,
    )


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_profile(_t(spark, source_dir)["customers"])


def customer_recent_months(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.customer_recent_months(t["invoices"], t["customers"], S.as_of)


def customer_period_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.customer_period_summary(t["invoices"], t["customers"], S.customer_period, S.as_of)


def customer_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.customer_monthly_revenue(t["invoices"], t["customers"], S.customer_period)


def customer_reactivation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.customer_reactivation(t["invoices"], t["customers"], S.customer_period, S.inactive_days)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cohort_retention(_t(spark, source_dir)["invoices"], datetime(2025, 7, 1))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(_t(spark, source_dir)["invoices"], S.as_of)


# Credit --------------------------------------------------------------------------------------

def open_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return credit.open_receivables(t["receivables"], t["customers"], S.as_of)


def credit_status(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return credit.credit_status(t["receivables"], t["customers"], S.as_of)


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return credit.receivables_aging(_t(spark, source_dir)["receivables"], S.as_of)


def credit_limit_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return credit.credit_limit_breaches(t["receivables"], t["customers"], S.as_of)


def credit_exposure_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return credit.credit_exposure_by_seller(t["customer_sellers"], t["customers"], t["receivables"], S.as_of)


# Products and recommendations ----------------------------------------------------------------

def _purchases(t, full_key: bool = False) -> DataFrame:
    return products.customer_products(t["invoices"], t["invoice_items"], t["products"], S.customer_period, full_key)


def customer_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _purchases(_t(spark, source_dir))


def customer_products_full_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return _purchases(_t(spark, source_dir), full_key=True)


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_affinity(_purchases(_t(spark, source_dir)))


def favourite_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.favourite_products(_purchases(_t(spark, source_dir)))


def suggested_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.suggested_products(_purchases(_t(spark, source_dir)))


def customer_top_items(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return products.customer_top_items(t["invoices"], t["invoice_items"], t["products"], S.customer_period)


def manufacturer_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return products.manufacturer_revenue_share(t["invoices"], t["invoice_items"], t["products"], S.customer_period)


def price_outlier_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return products.price_outlier_lines(t["invoices"], t["invoice_items"], S.customer_period)


# Channels ------------------------------------------------------------------------------------

def channel_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return channels.channel_stats(_t(spark, source_dir)["sales_orders"], S.channel_period, S.seller_id, S.main_branch)


def channel_stats_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return channels.channel_stats_by_seller(_t(spark, source_dir)["sales_orders"], S.channel_period, S.main_branch)


def channel_monthly_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return channels.channel_monthly_mix(_t(spark, source_dir)["sales_orders"])


# Quotas --------------------------------------------------------------------------------------

def product_quota_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quotas.product_quota_attainment(
        t["product_quotas"], t["sellers"], t["products"], t["invoices"], t["invoice_items"],
        S.channel_period, S.seller_id,
    )


def product_quota_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quotas.product_quota_totals(product_quota_rows(spark, source_dir))


def manufacturer_monthly_units(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quotas.manufacturer_monthly_units(
        t["invoices"], t["invoice_items"], t["products"], t["manufacturers"], t["sellers"], S.channel_period
    )


def manufacturer_quota_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quotas.manufacturer_quota_attainment(
        manufacturer_monthly_units(spark, source_dir), t["manufacturer_quotas"], S.seller_id
    )


def manufacturer_quota_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quotas.manufacturer_quota_totals(manufacturer_quota_rows(spark, source_dir))


def seller_quota_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quotas.seller_quota_trend(t["product_quotas"], t["invoices"], t["invoice_items"])


def quota_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quotas.quota_coverage(t["product_quotas"], t["invoices"], t["invoice_items"], S.channel_period)


# Jobs with side outputs ----------------------------------------------------------------------

def _out(spark: SparkSession, job: str, source_dir: str) -> str:
    return job_folder(spark, job, source_dir)


def dashboard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.dashboard_job(spark, _t(spark, source_dir), S, _out(spark, "dashboard_job", source_dir))


def customer_overview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.customer_overview_job(spark, _t(spark, source_dir), S, _out(spark, "customer_overview_job", source_dir))


def channel_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.channel_comparison_job(spark, _t(spark, source_dir), S, _out(spark, "channel_comparison", source_dir))


def product_quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.product_quota_job(spark, _t(spark, source_dir), S, _out(spark, "product_quota_attainment", source_dir))


def manufacturer_quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.manufacturer_quota_job(
        spark, _t(spark, source_dir), S, _out(spark, "manufacturer_quota_attainment", source_dir)
    )


# Sources and sinks ---------------------------------------------------------------------------

def load_sales_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated.load_sales_tables(spark, source_dir, _out(spark, "curated", source_dir))


def export_report_files(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _out(spark, "export_report_files", source_dir)
    rows = revenue.branch_monthly_revenue(_t(spark, source_dir)["invoices"])
    files.write_report(rows, os.path.join(out, "parquet"), "parquet")
    files.write_report(rows, os.path.join(out, "json"), "json")
    return files.read_report(spark, os.path.join(out, "json"), revenue.BRANCH_MONTHLY_REVENUE_SCHEMA, "json")


# Audits --------------------------------------------------------------------------------------

def duplicate_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_row_audit(_t(spark, source_dir))


def orphan_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_reference_audit(_t(spark, source_dir))


def invoice_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return audits.invoice_line_reconciliation(t["invoices"], t["invoice_items"])


def bridge_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return audits.bridge_match_audit(t["customer_sellers"], t["customers"])


def shared_tax_id_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.shared_tax_id_audit(_t(spark, source_dir)["customers"])


def reused_invoice_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.reused_invoice_numbers(_t(spark, source_dir)["invoices"])


def code_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.code_value_profile(_t(spark, source_dir))


# Market baskets ------------------------------------------------------------------------------

def product_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return baskets.product_pair_cooccurrence(t["invoices"], t["invoice_items"], S.customer_period)


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return baskets.frequent_product_sets(t["invoices"], t["invoice_items"], S.customer_period)


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return baskets.association_rules(t["invoices"], t["invoice_items"], S.customer_period)


# Approximate answers -------------------------------------------------------------------------

def approx_active_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_active_customers_by_month(_t(spark, source_dir)["invoices"])


def approx_invoice_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_invoice_total_quantiles(_t(spark, source_dir)["invoices"])


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return approx.approx_top_products(t["invoices"], t["invoice_items"], S.customer_period)


def approx_similar_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return approx.approx_similar_customers(t["invoices"], t["invoice_items"], S.customer_period)


# Learned reports -----------------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_segments_kmeans(_t(spark, source_dir)["invoices"], S.customer_period, date(2025, 6, 30))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return models.product_recommendations(t["invoices"], t["invoice_items"], datetime(2024, 7, 1), datetime(2025, 6, 1))


def churn_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return models.churn_risk_model(
        t["invoices"], t["invoice_items"], t["receivables"], t["customers"],
        datetime(2025, 1, 1), datetime(2025, 6, 30, 23, 59, 59),
    )


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return models.product_demand_forecast(t["invoices"], t["invoice_items"], date(2023, 7, 1), date(2025, 5, 1))


# Streaming refreshes -------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    # The state layout belongs to the job's code; a new layout starts from a fresh checkpoint.
    root = os.path.join(_out(spark, job, source_dir), sjobs.STATE_VERSION)
    return os.path.join(root, "checkpoint"), os.path.join(root, "table")


def _arriving(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One table as a stream, be it a single file or a folder of files: streams take either only by a pattern."""
    return sjobs.read_stream(spark, os.path.join(source_dir, f"{{{table}.parquet}}"), table)


def streaming_billed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    ckpt, table = _stream_paths(spark, "streaming_billed_revenue", source_dir)
    sjobs.run_to_end(sjobs.billed_revenue_stream(_arriving(spark, source_dir, "invoices"), ckpt, table))
    return spark.read.parquet(table)


def streaming_channel_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    ckpt, table = _stream_paths(spark, "streaming_channel_stats", source_dir)
    sjobs.run_to_end(sjobs.channel_stats_stream(_arriving(spark, source_dir, "sales_orders"), ckpt, table, S.main_branch))
    return spark.read.parquet(table)


def streaming_open_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    ckpt, table = _stream_paths(spark, "streaming_open_receivables", source_dir)
    sjobs.run_to_end(sjobs.open_receivables_stream(_arriving(spark, source_dir, "receivables"), ckpt, table))
    return sjobs.read_open_receivables(spark, table)


def streaming_invoice_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    ckpt, table = _stream_paths(spark, "streaming_invoice_dedup", source_dir)
    sjobs.run_to_end(sjobs.invoice_dedup_stream(_arriving(spark, source_dir, "invoices"), ckpt, table))
    return spark.read.parquet(table)


def streaming_unbilled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    ckpt, table = _stream_paths(spark, "streaming_unbilled_orders", source_dir)
    arriving = (_arriving(spark, source_dir, name) for name in ("sales_orders", "order_invoices"))
    sjobs.run_to_end(sjobs.unbilled_orders_stream(*arriving, ckpt, table))
    return sjobs.read_unbilled_orders(spark, table)


# Dated lines and what they tell about the assortment ------------------------------------------

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return curated.dated_lines(t["invoices"], t["invoice_items"])


def dated_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return curated.write_dated_lines(t["invoices"], t["invoice_items"], _out(spark, "dated_invoice_lines", source_dir))


def product_abc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return assortment.product_abc_curve(_lines(spark, source_dir), S.customer_period)


def reorder_reminders(spark: SparkSession, source_dir: str) -> DataFrame:
    return assortment.reorder_reminders(_lines(spark, source_dir), S.as_of)


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return assortment.revenue_change_drivers(_lines(spark, source_dir), S.as_of.date())


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return assortment.sales_cube(_lines(spark, source_dir), _t(spark, source_dir)["products"])


# Orders, quotas and the portfolio -------------------------------------------------------------

def order_to_invoice_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return orders.order_to_invoice_conversion(t["sales_orders"], t["order_invoices"], t["invoices"], S.main_branch)


def order_billing_time(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return orders.order_billing_time(t["sales_orders"], t["order_invoices"], t["invoices"])


def order_billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return orders.order_billing_reconciliation(t["sales_orders"], t["order_invoices"], t["invoices"])


def manufacturer_quota_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quotas.manufacturer_quota_trend(
        t["manufacturer_quotas"], t["sellers"], t["manufacturers"], t["products"], t["invoices"], t["invoice_items"]
    )


def customer_purchase_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.customer_purchase_bands(t["invoices"], t["customers"], S.customer_period)


def portfolio_default_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return credit.portfolio_default_rate(_t(spark, source_dir)["receivables"], S.as_of)


def quarantine_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    out = _out(spark, "quarantine_invoices", source_dir)
    return checks.quarantine_invoices(t["invoices"], t["invoice_items"], t["customers"], t["sellers"], S.as_of.year, out)


def report_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _out(spark, "report_requests_job", source_dir)
    return jobs.report_requests_job(spark, _t(spark, source_dir), EXTRACT_REQUESTS, out, S.main_branch)
