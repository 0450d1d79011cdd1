"""Checks on delivered invoice headers: faulty ones set aside, and changes between two extracts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_label, norm_code
from ledgerlens.functions.codes import BILLED_STATUS
from ledgerlens.sources.curated import INVOICE_KEY

KNOWN_STATUSES = (BILLED_STATUS, "C", "P", "D")


def _known(table: DataFrame, keys: list[str], name: str) -> DataFrame:
    return table.select(*keys).distinct().withColumn(name, F.lit(True))


def invoice_faults(invoices: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, last_year: int) -> DataFrame:
    """Each distinct invoice with ``reasons``, the faults that apply joined by commas, NULL for a sound one.

    Invoices dated after ``last_year`` are mistyped.
    """
    rows = (
        invoices.dropDuplicates(INVOICE_KEY)
        .join(_known(customers, ["customer_id"], "has_customer"), "customer_id", "left")
        .join(_known(sellers, ["seller_id"], "has_seller"), "seller_id", "left")
        .join(_known(items, INVOICE_KEY, "has_lines"), INVOICE_KEY, "left")
    )
    code = norm_code("status")
    faults: dict[str, Column] = {
        "no_customer": F.col("has_customer").isNull(),
        "no_seller": F.col("has_seller").isNull(),
        "no_total": F.col("total").isNull(),
        "bad_status": code.isNull() | ~code.isin(*KNOWN_STATUSES),
        "bad_date": F.year("issued_at") > last_year,
        "no_lines": (code == BILLED_STATUS) & F.col("has_lines").isNull(),
    }
    reasons = F.concat_ws(",", *(F.when(fault, F.lit(name)) for name, fault in faults.items()))
    return rows.select(*invoices.columns, F.nullif(reasons, F.lit("")).alias("reasons"))


def quarantine_invoices(invoices: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, last_year: int,
                        output_dir: str) -> DataFrame:
    """Write sound invoices to ``sound`` and faulty ones, with their reasons, to ``quarantined``; return the latter's keys and reasons.

    All invoices are checked and written once, so both tables come from one reading of the extract.
    """
    spark = invoices.sparkSession
    checked, sound, faulty = (os.path.join(output_dir, name) for name in ("checked", "sound", "quarantined"))
    invoice_faults(invoices, items, customers, sellers, last_year).write.mode("overwrite").parquet(checked)
    rows = spark.read.parquet(checked)
    rows.filter("reasons is null").drop("reasons").write.mode("overwrite").parquet(sound)
    rows.filter("reasons is not null").write.mode("overwrite").parquet(faulty)
    return spark.read.parquet(faulty).select(*INVOICE_KEY, "reasons")


def changed_invoices(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Invoices that differ between two extracts: key, ``change``, ``changed_columns`` and both issue times.

    Rows of one extract with the same key are copies. NULL equals NULL and differs from every value.
    """
    others = [c for c in new.columns if c not in INVOICE_KEY]
    old, now = (
        t.dropDuplicates(INVOICE_KEY).select(*INVOICE_KEY, F.struct(*others).alias(name)) for t, name in ((previous, "old"), (new, "now"))
    )
    differ = F.concat_ws(",", *(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in others))
    both = F.col("old").isNotNull() & F.col("now").isNotNull()
    rows = old.join(now, INVOICE_KEY, "full").withColumn("changed_columns", F.when(both, differ))
    change = F.when(F.col("old").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return rows.filter(~both | (F.col("changed_columns") != "")).select(
        *INVOICE_KEY, change.alias("change"), "changed_columns", F.col("old.issued_at").alias("issued_before"), F.col("now.issued_at").alias("issued_now")
    )


def record_changes(previous: DataFrame, new: DataFrame, output_dir: str) -> DataFrame:
    """Write the changes between two extracts, and the months that need new reports; return the changes."""
    spark = new.sparkSession
    changes, months = (os.path.join(output_dir, name) for name in ("changes", "months"))
    changed_invoices(previous, new).write.mode("overwrite").parquet(changes)
    written = spark.read.parquet(changes)
    touched = written.select(F.explode(F.array_compact(F.array("issued_before", "issued_now"))).alias("issued_at"))
    touched.select(month_label("issued_at").alias("period")).distinct().write.mode("overwrite").parquet(months)
    return written.select(*INVOICE_KEY, "change", "changed_columns")


QUARANTINE_INVOICES_SQL = """
WITH i AS (SELECT DISTINCT *, upper(rtrim(status)) AS code FROM invoices),
r AS (SELECT branch_id, series, invoice_no, concat_ws(',',
    CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers) THEN 'no_customer' END,
    CASE WHEN seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers) THEN 'no_seller' END,
    CASE WHEN total IS NULL THEN 'no_total' END,
    CASE WHEN code IS NULL OR code NOT IN ('F', 'C', 'P', 'D') THEN 'bad_status' END,
    CASE WHEN year(issued_at) > 2025 THEN 'bad_date' END,
    CASE WHEN code = 'F' AND NOT EXISTS (SELECT 1 FROM invoice_items l
      WHERE (l.branch_id, l.series, l.invoice_no) = (i.branch_id, i.series, i.invoice_no)) THEN 'no_lines' END) AS reasons FROM i)
SELECT * FROM r WHERE reasons <> ''
"""
