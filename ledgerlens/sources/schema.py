"""Declared schemas of the eleven sales tables and of the links from orders to invoices.

Money and quantities are ``decimal(18,4)``, ids ``bigint``, times naive local ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "invoices": _schema(
        ("branch_id", IntegerType()),
        ("series", StringType()),
        ("invoice_no", LongType()),
        ("customer_id", LongType()),
        ("seller_id", LongType()),
        ("issued_at", TimestampNTZType()),
        ("status", StringType()),
        ("total", MONEY),
    ),
    "invoice_items": _schema(
        ("branch_id", IntegerType()),
        ("series", StringType()),
        ("invoice_no", LongType()),
        ("product_id", LongType()),
        ("qty", MONEY),
        ("bonus_qty", MONEY),
        ("net_amount", MONEY),
        ("tax_st", MONEY),
        ("tax_st_res", MONEY),
    ),
    "customers": _schema(
        ("customer_id", LongType()),
        ("customer_name", StringType()),
        ("tax_id", StringType()),
        ("credit_limit", MONEY),
    ),
    "customer_sellers": _schema(("tax_id", StringType()), ("seller_id", LongType())),
    "receivables": _schema(
        ("customer_id", LongType()),
        ("balance", MONEY),
        ("due_at", TimestampNTZType()),
        ("status", StringType()),
    ),
    "sales_orders": _schema(
        ("order_no", LongType()),
        ("branch_id", IntegerType()),
        ("seller_id", LongType()),
        ("order_type", StringType()),
        ("status", StringType()),
        ("ordered_at", TimestampNTZType()),
        ("origin", StringType()),
        ("amount", MONEY),
    ),
    "sellers": _schema(
        ("seller_id", LongType()), ("seller_name", StringType()), ("blocked", IntegerType())
    ),
    "manufacturers": _schema(("manufacturer_id", LongType()), ("manufacturer_name", StringType())),
    "products": _schema(
        ("product_id", LongType()), ("description", StringType()), ("manufacturer_id", LongType())
    ),
    "product_quotas": _schema(
        ("seller_id", LongType()),
        ("product_id", LongType()),
        ("ref_year", IntegerType()),
        ("ref_month", IntegerType()),
        ("quota", MONEY),
    ),
    "manufacturer_quotas": _schema(
        ("seller_id", LongType()),
        ("manufacturer_id", LongType()),
        ("ref_year", IntegerType()),
        ("ref_month", IntegerType()),
        ("quota", MONEY),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Which invoices billed which order; delivered beside the sales tables, for reports on orders only.
SCHEMAS["order_invoices"] = _schema(
    ("order_no", LongType()), ("branch_id", IntegerType()), ("series", StringType()), ("invoice_no", LongType())
)

# Code columns whose values are compared case-insensitively without trailing spaces.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "invoices": ("status",),
    "receivables": ("status",),
    "sales_orders": ("order_type", "status", "origin"),
}
