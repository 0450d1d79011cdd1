"""Sources and sinks: typed loads, curated copies, report files, JDBC ranges and keyed merges."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources import load_tables, read_table
from ledgerlens.sources.schema import SCHEMAS
from ledgerlens.sources.tables import conform
from ledgerlens.operators.revenue import BRANCH_MONTHLY_REVENUE_SCHEMA, branch_monthly_revenue

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("column, kind, value", [
    ("branch_id", "bigint", 2**40),  # overflows the declared int
    ("branch_id", "double", 1.9),  # a fraction in a whole number
    ("total", "double", 2.123456),  # more decimals than declared
])
def test_values_that_do_not_fit_the_schema_fail_the_load(spark, column, kind, value):
    # Made-up invoice with every declared column, one of them delivered in a wider type.
    row = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["invoices"]))
    fits, misfit = (row.withColumn(column, F.lit(v).cast(kind)) for v in (2, value))
    assert conform(fits, SCHEMAS["invoices"]).first()[column] == 2
    with pytest.raises(Exception, match="does not fit"):
        conform(misfit, SCHEMAS["invoices"]).collect()


def test_tables_can_be_bound_from_frames(spark, data_dir):
    raw = {n: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{n}.parquet")) for n in ("invoices", "sellers")}
    t = load_tables(spark, raw, names=("invoices", "sellers"))
    assert t["invoices"].count() == raw["invoices"].count()
    assert dict(t["invoices"].dtypes)["issued_at"] == "timestamp_ntz"
    assert datetime(2020, 1, 1) < t["invoices"].agg(F.max("issued_at")).first()[0]
