"""Data-quality audits of the raw extract: repeats, orphans, reconciliation, tax ids and codes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import norm_code
from ledgerlens.sources.schema import CODE_COLUMNS, TABLE_NAMES

INVOICE_KEY = ["branch_id", "series", "invoice_no"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_row_audit(tables: Mapping[str, DataFrame], names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Rows, distinct rows and exact repeats per table (NULL equals NULL; case and spaces count).

    One aggregation per table: grouping on every column gives the distinct rows, and summing the
    group sizes gives the row count.
    """
    frames = []
    for name in names:
        df = tables[name]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")
        )
    return _union(frames).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def _orphans(check: str, rows: DataFrame, ref: DataFrame, keys: list[str]) -> DataFrame:
    present = rows
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    missing = present.join(ref.select(*keys).distinct(), keys, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(check).alias("check_name"), "violations")


def orphan_reference_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL reference finds no row in the referenced table; always nine checks."""
    t = tables
    checks = [
        ("lines_without_header", t["invoice_items"].select(*INVOICE_KEY), t["invoices"], INVOICE_KEY),
        ("invoices_unknown_customer", t["invoices"].select("customer_id"), t["customers"], ["customer_id"]),
        ("invoices_unknown_seller", t["invoices"].select("seller_id"), t["sellers"], ["seller_id"]),
        ("receivables_unknown_customer", t["receivables"].select("customer_id"), t["customers"], ["customer_id"]),
        ("orders_unknown_seller", t["sales_orders"].select("seller_id"), t["sellers"], ["seller_id"]),
        ("lines_unknown_product", t["invoice_items"].select("product_id"), t["products"], ["product_id"]),
        ("products_unknown_manufacturer", t["products"].select("manufacturer_id"), t["manufacturers"], ["manufacturer_id"]),
        ("product_quotas_unknown_product", t["product_quotas"].select("product_id"), t["products"], ["product_id"]),
        ("manufacturer_quotas_unknown_manufacturer", t["manufacturer_quotas"].select("manufacturer_id"),
         t["manufacturers"], ["manufacturer_id"]),
    ]
    return _union([_orphans(*c) for c in checks])


def invoice_line_reconciliation(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Each distinct invoice header's total against the sum of its lines' net value and tax."""
    headers = invoices.select(*INVOICE_KEY, F.col("total").alias("header_total")).dropDuplicates(INVOICE_KEY)
    lines = items.groupBy(*INVOICE_KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("net_amount").alias("lines_net"),
        F.sum(F.coalesce(F.col("tax_st"), F.lit(0))).alias("lines_tax"),
    )
    j = headers.join(lines, INVOICE_KEY, "left")
    net = F.coalesce(F.col("lines_net"), F.lit(0)).cast("decimal(28,4)")
    tax = F.coalesce(F.col("lines_tax"), F.lit(0)).cast("decimal(28,4)")
    return j.select(
        *INVOICE_KEY, "header_total",
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
        net.alias("lines_net"), tax.alias("lines_tax"),
        (F.col("header_total") - net - tax).alias("difference"),
    )


def _digits(c: str):
    return F.regexp_replace(F.col(c), "[^0-9]", "")


def bridge_match_audit(customer_sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Bridge tax ids that match no customer exactly, and whether their digits would match."""
    known = customers.filter(F.col("tax_id").isNotNull())
    unmatched = (
        customer_sellers.groupBy("tax_id").agg(F.count(F.lit(1)).alias("bridge_rows"))
        .join(known.select("tax_id").distinct(), "tax_id", "left_anti")
    )
    digit_ids = known.select(_digits("tax_id").alias("digits")).distinct().withColumn("hit", F.lit(True))
    return (
        unmatched.withColumn("digits", _digits("tax_id"))
        .join(digit_ids, "digits", "left")
        .select("tax_id", "bridge_rows", F.coalesce(F.col("hit"), F.lit(False)).alias("digits_match"))
    )


def shared_tax_id_audit(customers: DataFrame) -> DataFrame:
    """Tax ids (digits only) registered on two or more customers, with those customers' ids."""
    return (
        customers.select("customer_id", _digits("tax_id").alias("tax_digits"))
        .filter(F.col("tax_digits").isNotNull() & (F.col("tax_digits") != ""))
        .groupBy("tax_digits")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .filter(F.col("customer_count") >= 2)
    )


def reused_invoice_numbers(invoices: DataFrame) -> DataFrame:
    """Invoice numbers held by more than one (branch, series)."""
    return (
        invoices.select(*INVOICE_KEY).distinct()
        .groupBy("invoice_no").agg(F.count(F.lit(1)).alias("key_count"))
        .filter(F.col("key_count") >= 2)
    )


def code_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of every raw value of every code column, beside its normalised form."""
    frames = []
    for table, columns in CODE_COLUMNS.items():
        for column in columns:
            frames.append(
                tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(f"{table}.{column}").alias("column_name"), "value", "row_count",
                        norm_code("value").alias("normalised"))
            )
    return _union(frames)


DUPLICATE_ROW_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in TABLE_NAMES
)


def _orphan_sql(check: str, table: str, ref: str, cols: list[str]) -> str:
    present = " AND ".join(f"x.{c} IS NOT NULL" for c in cols)
    match = " AND ".join(f"r.{c} = x.{c}" for c in cols)
    return (f"SELECT '{check}' AS check_name, COUNT(*) AS violations FROM {table} x "
            f"WHERE {present} AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE {match})")


ORPHAN_REFERENCE_AUDIT_SQL = " UNION ALL ".join([
    _orphan_sql("lines_without_header", "invoice_items", "invoices", INVOICE_KEY),
    _orphan_sql("invoices_unknown_customer", "invoices", "customers", ["customer_id"]),
    _orphan_sql("invoices_unknown_seller", "invoices", "sellers", ["seller_id"]),
    _orphan_sql("receivables_unknown_customer", "receivables", "customers", ["customer_id"]),
    _orphan_sql("orders_unknown_seller", "sales_orders", "sellers", ["seller_id"]),
    _orphan_sql("lines_unknown_product", "invoice_items", "products", ["product_id"]),
    _orphan_sql("products_unknown_manufacturer", "products", "manufacturers", ["manufacturer_id"]),
    _orphan_sql("product_quotas_unknown_product", "product_quotas", "products", ["product_id"]),
    _orphan_sql("manufacturer_quotas_unknown_manufacturer", "manufacturer_quotas", "manufacturers", ["manufacturer_id"]),
])

INVOICE_LINE_RECONCILIATION_SQL = """
WITH h AS (SELECT DISTINCT branch_id, series, invoice_no, total FROM invoices),
l AS (SELECT branch_id, series, invoice_no, COUNT(*) AS line_count, SUM(net_amount) AS lines_net,
             SUM(COALESCE(tax_st, 0)) AS lines_tax
      FROM invoice_items GROUP BY 1, 2, 3)
SELECT h.branch_id, h.series, h.invoice_no, h.total AS header_total,
       COALESCE(l.line_count, 0) AS line_count, COALESCE(l.lines_net, 0) AS lines_net,
       COALESCE(l.lines_tax, 0) AS lines_tax,
       h.total - COALESCE(l.lines_net, 0) - COALESCE(l.lines_tax, 0) AS difference
FROM h LEFT JOIN l USING (branch_id, series, invoice_no)
"""

BRIDGE_MATCH_AUDIT_SQL = """
SELECT cs.tax_id, COUNT(*) AS bridge_rows,
       EXISTS (SELECT 1 FROM customers c WHERE c.tax_id IS NOT NULL
               AND regexp_replace(c.tax_id, '[^0-9]', '', 'g') = regexp_replace(cs.tax_id, '[^0-9]', '', 'g'))
         AS digits_match
FROM customer_sellers cs
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.tax_id = cs.tax_id)
GROUP BY cs.tax_id
"""

SHARED_TAX_ID_AUDIT_SQL = """
SELECT regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_digits, COUNT(*) AS customer_count,
       list(customer_id ORDER BY customer_id) AS customer_ids
FROM customers
WHERE tax_id IS NOT NULL AND regexp_replace(tax_id, '[^0-9]', '', 'g') <> ''
GROUP BY 1 HAVING COUNT(*) >= 2
"""

REUSED_INVOICE_NUMBERS_SQL = """
SELECT invoice_no, COUNT(*) AS key_count
FROM (SELECT DISTINCT branch_id, series, invoice_no FROM invoices)
GROUP BY invoice_no HAVING COUNT(*) >= 2
"""

CODE_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS column_name, {c} AS value, COUNT(*) AS row_count, upper(rtrim({c})) AS normalised "
    f"FROM {t} GROUP BY {c}"
    for t, cols in CODE_COLUMNS.items() for c in cols
)
