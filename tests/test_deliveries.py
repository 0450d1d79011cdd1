"""Dated lines, quarantine, changes between extracts and keyed tables after a stop. All rows are made up."""

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import customer_period
from ledgerlens.operators import customers, orders
from ledgerlens.sources import load_tables
from ledgerlens.sources.checks import changed_invoices, quarantine_invoices
from ledgerlens.sources.schema import SCHEMAS
from ledgerlens.sources.tables import conform
from ledgerlens.streaming import jobs
from oracle import assert_same_rows, rows_of_spark
from tables import frame, money


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_each_invoice_is_sound_or_quarantined(spark, data_dir):
    t, out = load_tables(spark, os.path.join(data_dir, "odd")), scratch()
    quarantine_invoices(t["invoices"], t["invoice_items"], t["customers"], t["sellers"], 2025, out)
    sound, faulty = (spark.read.parquet(os.path.join(out, name)) for name in ("sound", "quarantined"))
    assert sound.count() and faulty.count()
    assert_same_rows(rows_of_spark(sound.union(faulty.drop("reasons"))), rows_of_spark(t["invoices"].distinct()))


def test_changes_tell_null_from_values(spark):
    def extract(*rows):
        names = ("invoice_no", "status", "total")
        return frame(spark, "invoices", [{"branch_id": 0, "series": "1", **dict(zip(names, r))} for r in rows])

    before = extract((1, "F", money(1)), (2, None, None), (3, "F", None), (4, "F", money(4)), (4, "F", money(4)))
    now = extract((2, None, None), (3, "f", money(0)), (4, "F", money(4)), (5, None, None))
    got = {r["invoice_no"]: (r["change"], r["changed_columns"]) for r in changed_invoices(before, now).collect()}
    assert got == {1: ("removed", None), 3: ("changed", "status,total"), 5: ("added", None)}


@pytest.mark.parametrize("arrival", [("orders", "links", "more links"), ("links", "more links", "orders")])
def test_unbilled_orders_do_not_depend_on_arrival(spark, arrival):
    root = scratch()
    told = {"order_type": "V", "status": "d ", "ordered_at": datetime(2025, 1, 1), "branch_id": 1}
    given = {
        "orders": ("sales_orders", [{"order_no": n, **told} for n in (1, 1, 2, 3)] + [{"order_no": 4, **told, "order_type": "c"}]),
        "links": ("order_invoices", [{"order_no": 1}, {"order_no": 9}]),
        "more links": ("order_invoices", [{"order_no": 1}, {"order_no": 3}]),
    }
    for name in ("sales_orders", "order_invoices"):
        os.makedirs(os.path.join(root, name))
    for part in arrival:  # each part arrives while the job is stopped
        name, rows = given[part]
        frame(spark, name, rows).coalesce(1).write.mode("append").parquet(os.path.join(root, name))
        streams = (jobs.read_stream(spark, os.path.join(root, n), n) for n in ("sales_orders", "order_invoices"))
        jobs.run_to_end(jobs.unbilled_orders_stream(*streams, os.path.join(root, "checkpoint"), os.path.join(root, "table"), buckets=2))
    assert [r["order_no"] for r in jobs.read_unbilled_orders(spark, os.path.join(root, "table")).collect()] == [2]


def test_an_order_billed_in_parts_counts_once(spark):
    told = {"order_type": "V", "status": "P", "seller_id": 7, "branch_id": 0, "ordered_at": datetime(2025, 1, 31, 23)}
    sales = frame(spark, "sales_orders", [{"order_no": 1, "origin": "tel", **told}, {"order_no": 2, "origin": " TEL", **told}])
    links = frame(spark, "order_invoices", [{"order_no": 1, "branch_id": 0, "series": "1", "invoice_no": n} for n in (1, 1, 2, 3)])
    days = {1: (2, "F"), 2: (3, "f "), 3: (1, "C")}
    heads = [{"branch_id": 0, "series": "1", "invoice_no": n, "status": s, "issued_at": datetime(2025, 2, d)} for n, (d, s) in days.items()]
    invoices = frame(spark, "invoices", heads)
    got = {r["channel"]: tuple(r)[2:] for r in orders.order_to_invoice_conversion(sales, links, invoices).collect()}
    assert got == {"T": (1, 1, 100.0), "Total": (2, 1, 50.0)}
    assert [tuple(r) for r in orders.order_billing_time(sales, links, invoices).collect()] == [(0, "2025/01", 1, 2, 2)]


def test_orders_and_invoices_compare_in_linked_groups(spark):
    sales = frame(spark, "sales_orders", [{"order_no": n, "amount": a} for n, a in
                                          [(1, money(10)), (1, money(10)), (2, None), (3, money(5)), (4, money(7)), (5, money(1)), (6, money(3))]])
    pairs = [(3, 11), (2, 11), (2, 12), (1, 12), (1, 12), (4, 13), (4, 14), (5, 15), (9, 13), (6, 99)]
    links = frame(spark, "order_invoices", [{"order_no": o, "branch_id": 0, "series": "1", "invoice_no": i} for o, i in pairs])
    heads = [(11, "F", money(6)), (12, "f ", money(8)), (12, "f ", money(8)), (13, "F", money(7)), (14, "F", None), (15, "C", money(1))]
    invoices = frame(spark, "invoices", [{"branch_id": 0, "series": "1", "invoice_no": i, "status": s, "total": t} for i, s, t in heads])
    got = sorted(tuple(r) for r in orders.order_billing_reconciliation(sales, links, invoices).collect())
    assert got == [(1, 3, 2, money(15), money(14), money(-1)), (4, 1, 2, money(7), money(7), money(0))]
    assert orders.order_billing_reconciliation(sales, links.limit(0), invoices).count() == 0


def test_a_chain_of_orders_is_one_group(spark):
    orders_in_chain = 40
    sales = frame(spark, "sales_orders", [{"order_no": n, "amount": money(1)} for n in range(orders_in_chain)])
    pairs = [(n + k, n) for n in range(orders_in_chain - 1) for k in (0, 1)]  # invoice n bills orders n and n + 1
    links = frame(spark, "order_invoices", [{"order_no": o, "branch_id": 0, "series": "1", "invoice_no": i} for o, i in pairs])
    invoices = frame(spark, "invoices", [{"branch_id": 0, "series": "1", "invoice_no": n, "status": "F", "total": money(1)}
                                         for n in range(orders_in_chain - 1)])
    got = [tuple(r) for r in orders.order_billing_reconciliation(sales, links, invoices).collect()]
    assert got == [(0, 40, 39, money(40), money(39), money(-1))]


def test_a_backslash_is_plain_text_in_search(spark):
    t = {"customers": frame(spark, "customers", [{"customer_id": 1, "customer_name": "A\\B"}, {"customer_id": 2, "customer_name": "AB"}])}
    for name in ("invoices", "customer_sellers", "sellers"):
        t[name] = frame(spark, name, [])
    period = customer_period(date(2025, 1, 1), date(2025, 1, 31))
    for term in ("\\", "a\\b"):
        found = customers.customer_search(t["invoices"], t["customers"], t["customer_sellers"], t["sellers"], period, term)
        assert [r["customer_id"] for r in found.collect()] == [1]


def test_text_with_more_digits_than_declared_fails_the_load(spark):
    row = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["invoices"]))
    assert conform(row.withColumn("total", F.lit(" 2.5000")), SCHEMAS["invoices"]).first()["total"] == money(2.5)
    with pytest.raises(Exception, match="does not fit"):
        conform(row.withColumn("total", F.lit("2.123456")), SCHEMAS["invoices"]).collect()
