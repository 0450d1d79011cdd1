"""Purchase and manufacturer reports against plain Python over the same rows."""

import os
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from ledgerlens.plans import reports
from oracle import assert_same_rows, rows_of_spark

CUSTOMER_PERIOD = datetime(2025, 1, 1), datetime(2025, 6, 30, 23, 59)
QUOTA_PERIOD = datetime(2025, 6, 1), datetime(2025, 6, 30)


class Sales:
    """The tables of a folder as lists of dictionaries, and what was billed in a period."""

    def __init__(self, folder):
        self.folder = folder

    def __getitem__(self, name):
        found = duckdb.sql(f"FROM read_parquet('{self.folder}/{name}.parquet')")
        return [dict(zip(found.columns, row)) for row in found.fetchall()]

    def billed_lines(self, period, full_key=False):
        """Pairs of a billed header and a line; the line's number decides, or its whole key."""
        keys = ("branch_id", "series", "invoice_no") if full_key else ("invoice_no",)
        lines = defaultdict(list)
        for line in self["invoice_items"]:
            lines[tuple(line[k] for k in keys)].append(line)
        for head in self["invoices"]:
            if (head["status"] or "").rstrip(" ").upper() == "F" and period[0] <= head["issued_at"] <= period[1]:
                for line in lines[tuple(head[k] for k in keys)]:
                    yield head, line

    def purchases(self, full_key=False):
        catalogue = {p["product_id"]: p for p in self["products"]}
        quantities, numbers = defaultdict(list), defaultdict(set)
        for head, line in self.billed_lines(CUSTOMER_PERIOD, full_key):
            if head["customer_id"] is not None and line["product_id"] in catalogue:
                pair = head["customer_id"], line["product_id"]
                quantities[pair].append(line["qty"])
                numbers[pair].add(head["invoice_no"])
        for (customer, product), values in quantities.items():
            known = [v for v in values if v is not None]
            named = catalogue[product]
            yield customer, product, named["description"], named["manufacturer_id"], sum(known) if known else None, len(numbers[customer, product])


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


def plain(rows):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows]


def test_customer_products(spark, source):
    assert_same_rows(rows_of_spark(reports.customer_products(spark, source)), plain(Sales(source).purchases()))
    assert_same_rows(rows_of_spark(reports.customer_products_full_key(spark, source)), plain(Sales(source).purchases(full_key=True)))


def null_first(value):
    return value is not None, value or ""


def test_favourites_and_suggestions(spark, source):
    favourites, bought, makers = defaultdict(list), defaultdict(set), defaultdict(lambda: defaultdict(set))
    for customer, product, name, maker, qty, _ in Sales(source).purchases():
        favourites[customer].append((qty is None, -(qty or 0), product, name))
        if maker is not None:
            bought[customer].add((name, maker))
            makers[maker][name].add(customer)
    expected = {}
    for customer, rows in favourites.items():
        labels = [f"{name} ({int(-qty)} un)".strip(" ") for unknown, qty, _, name in sorted(rows, key=lambda r: r[:3])[:5] if name is not None and not unknown]
        if labels:
            expected[customer] = labels
    assert {r["customer_id"]: r["items"] for r in reports.favourite_products(spark, source).collect()} == expected

    affinity, suggested = Counter(), {}
    for customer, products in bought.items():
        made_by = defaultdict(set)
        for name, maker in products:
            made_by[name].add(maker)
        scores = Counter()
        for base, of in made_by.items():
            buyers = defaultdict(set)
            for maker in of:
                for related, who in makers[maker].items():
                    buyers[related] |= who
            scores.update({(base, related): len(who - {customer}) for related, who in buyers.items() if who - {customer}})
        affinity[customer] = len(scores), sum(scores.values())
        best = sorted(scores, key=lambda pair: (-scores[pair], null_first(pair[1]), null_first(pair[0])))[:5]
        labels = [f"{related} (Base: {base})".strip(" ") for base, related in best if base is not None and related is not None]
        if labels:
            suggested[customer] = labels
    assert {r["customer_id"]: r["items"] for r in reports.suggested_products(spark, source).collect()} == suggested
    per_customer = reports.product_affinity(spark, source).groupBy("customer_id").agg({"*": "count", "popularity": "sum"})
    assert {r[0]: (r["count(1)"], r["sum(popularity)"]) for r in per_customer.collect()} == {c: n for c, n in affinity.items() if n[0]}


def test_manufacturer_units_and_quotas(spark, source):
    sales = Sales(source)
    maker_of = {p["product_id"]: p["manufacturer_id"] for p in sales["products"]}
    makers = {m["manufacturer_id"]: m["manufacturer_name"] for m in sales["manufacturers"]}
    sellers = {s["seller_id"]: s["seller_name"] for s in sales["sellers"]}
    units = {}
    for head, line in sales.billed_lines(QUOTA_PERIOD):
        maker, seller = maker_of.get(line["product_id"]), head["seller_id"]
        if maker in makers and seller in sellers:
            so_far = units.setdefault((maker, seller), None)
            if line["qty"] is not None and line["bonus_qty"] is not None:
                units[maker, seller] = (so_far or 0) + line["qty"] + line["bonus_qty"]
    rows = [(2025, 6, maker, makers[maker], seller, sellers[seller], n) for (maker, seller), n in units.items()]
    assert_same_rows(rows_of_spark(reports.manufacturer_monthly_units(spark, source)), plain(rows))

    matched = []
    for quota in sales["manufacturer_quotas"]:
        key, goal = (quota["manufacturer_id"], quota["seller_id"]), quota["quota"]
        if (quota["ref_year"], quota["ref_month"]) == (2025, 6) and (goal or 0) > 0 and key in units:
            n = units[key]
            status = "META BATIDA" if n is not None and n >= goal else "PENDENTE"
            short, share = (0, None) if n is None else (max(goal - n, 0), float(n) / float(goal) * 100)
            matched.append((2025, 6, key[0], makers[key[0]], key[1], sellers[key[1]], n, goal, short, status, share))
    assert_same_rows(rows_of_spark(reports.manufacturer_quota_attainment(spark, source)), plain(matched))
    totals = int(sum(r[6] or 0 for r in matched)), int(sum(r[7] for r in matched))
    assert [tuple(r) for r in reports.manufacturer_quota_totals(spark, source).collect()] == [totals]
