"""Streaming jobs: a stop and restart from saved progress gives the result of one uninterrupted run."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import reports
from ledgerlens.sources import load_tables
from ledgerlens.streaming import jobs
from oracle import assert_same_rows, rows_of_spark


def _deliveries(spark, data_dir, table, n=3):
    """Split a delivered table into ``n`` files, the last one repeating rows of the first."""
    df = load_tables(spark, os.path.join(data_dir, "sf0.001"))[table]
    parts = df.randomSplit([1.0] * n, seed=4)
    parts[-1] = parts[-1].unionByName(parts[0].limit(20))
    return df, parts


def _write(part, folder, i):
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    for f in os.listdir(os.path.join(folder, f"part{i}")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(folder, f"part{i}", f), os.path.join(folder, f"batch{i}.parquet"))


def _run_in_two_legs(spark, parts, start_query, table):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, ckpt, out = (os.path.join(root, x) for x in ("inbox", "checkpoint", "table"))
    os.makedirs(inbox)
    for i, part in enumerate(parts[:-1]):
        _write(part, inbox, i)
    jobs.run_to_end(start_query(jobs.read_stream(spark, inbox, table, "batch*.parquet", 1), ckpt, out))
    _write(parts[-1], inbox, len(parts) - 1)  # arrives while the job is stopped
    jobs.run_to_end(start_query(jobs.read_stream(spark, inbox, table, "batch*.parquet", 1), ckpt, out))
    return spark.read.parquet(out)


def test_billed_revenue_survives_a_restart(spark, data_dir):
    _, parts = _deliveries(spark, data_dir, "invoices")
    got = _run_in_two_legs(spark, parts, jobs.billed_revenue_stream, "invoices")
    everything = parts[0]
    for p in parts[1:]:
        everything = everything.unionByName(p)
    expected = (
        everything.filter(F.upper(F.rtrim("status")) == "F")
        .groupBy("branch_id", F.date_format("issued_at", "yyyy/MM").alias("period"))
        .agg(F.coalesce(F.sum("total"), F.lit(0)).alias("revenue"), F.count(F.lit(1)).alias("invoice_count"))
    )
    assert_same_rows(rows_of_spark(got.select("branch_id", "period", "revenue", "invoice_count")),
                     rows_of_spark(expected))


def test_open_receivables_survive_a_restart(spark, data_dir):
    _, parts = _deliveries(spark, data_dir, "receivables")
    got = _run_in_two_legs(spark, parts, jobs.open_receivables_stream, "receivables").select(
        "customer_id", "open_items", "open_balance")
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    expected = (
        everything.filter(F.upper(F.rtrim("status")).isin("A", "P") & (F.col("balance") > 0))
        .groupBy("customer_id").agg(F.count(F.lit(1)), F.sum("balance"))
    )
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_channel_stats_survive_a_restart(spark, data_dir):
    _, parts = _deliveries(spark, data_dir, "sales_orders")
    got = _run_in_two_legs(spark, parts, jobs.channel_stats_stream, "sales_orders")
    assert got.groupBy("day").count().filter("count != 3").count() == 0
    totals = got.filter("channel = 'Total'").agg(F.sum("order_count")).first()[0]
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    t = F.upper(F.rtrim("order_type"))
    expected = everything.filter(
        (F.col("branch_id") == 0) & t.isNotNull() & (t != "C") & F.upper(F.rtrim("status")).isin("P", "D")
    ).count()
    assert totals == expected


def test_dedup_writes_each_key_once_across_restarts(spark, data_dir):
    df, parts = _deliveries(spark, data_dir, "invoices")
    got = _run_in_two_legs(spark, parts, jobs.invoice_dedup_stream, "invoices")
    keys = ["branch_id", "series", "invoice_no"]
    assert got.count() == got.select(*keys).distinct().count() == df.select(*keys).distinct().count()


@pytest.mark.parametrize("job, tables", [
    ("streaming_billed_revenue", ["invoices"]),
    ("streaming_channel_stats", ["sales_orders"]),
    ("streaming_invoice_dedup", ["invoices"]),
    ("streaming_open_receivables", ["receivables"]),
    ("streaming_unbilled_orders", ["sales_orders", "order_invoices"]),
])
def test_tables_may_be_folders_of_files(spark, data_dir, job, tables):
    single = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in tables:
        spark.read.parquet(os.path.join(single, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{table}.parquet"))
    run = getattr(reports, job)
    expected = rows_of_spark(run(spark, single))
    assert expected
    assert_same_rows(rows_of_spark(run(spark, folder)), expected)
