"""Approximate answers stay within their stated error; basket mining matches brute force."""

import os
from collections import Counter
from itertools import combinations

import pytest

from ledgerlens.operators import baskets, products
from ledgerlens.plans import reports
from ledgerlens.settings import EXTRACT_SETTINGS
from oracle import duck
from tables import frame, money, ts

BILLED = "upper(rtrim(i.status)) = 'F'"
PERIOD = "i.issued_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:00'"


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_customer_estimates_within_five_percent(spark, source):
    exact = dict(duck(source).execute(f"""
        SELECT strftime(i.issued_at, '%Y/%m'), COUNT(DISTINCT i.customer_id) FROM invoices i
        WHERE i.customer_id IS NOT NULL AND {BILLED} GROUP BY 1""").fetchall())
    got = {r.period: r.customers_estimate for r in reports.approx_active_customers_by_month(spark, source).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantile_estimates_within_rank_or_value_error(spark, source):
    rows = duck(source).execute(f"""
        SELECT strftime(i.issued_at, '%Y/%m'), list(CAST(i.total AS DOUBLE) ORDER BY i.total) FROM invoices i
        WHERE i.total IS NOT NULL AND {BILLED} GROUP BY 1""").fetchall()
    exact = dict(rows)
    for r in reports.approx_invoice_total_quantiles(spark, source).collect():
        values = exact[r.period]
        n = len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            k = next(i for i in range(n) if (i + 1) >= q * n)
            truth = values[k]
            close = abs(est - truth) <= 0.02 * abs(truth)
            ranks = [i for i, v in enumerate(values) if v == est]
            assert close or (ranks and min(abs(i - k) for i in ranks) <= 0.005 * n), (r.period, q, est, truth)


def test_top_products_cover_every_heavy_product(spark, source):
    rows = duck(source).execute(f"""
        SELECT it.product_id, COUNT(*) FROM invoices i JOIN invoice_items it
          ON it.branch_id = i.branch_id AND it.series = i.series AND it.invoice_no = i.invoice_no
        WHERE {BILLED} AND {PERIOD} GROUP BY 1""").fetchall()
    n = sum(c for _, c in rows)
    share = {p: c / n for p, c in rows if p is not None}
    got = {r.product_id: r.est_share for r in reports.approx_top_products(spark, source).collect()}
    assert {p for p, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[p] >= 0.005 and abs(got[p] - share[p]) <= 0.001 for p in got)


def _customer_sets(source):
    rows = duck(source).execute(f"""
        SELECT i.customer_id, list(DISTINCT it.product_id) FROM invoices i JOIN invoice_items it
          ON it.branch_id = i.branch_id AND it.series = i.series AND it.invoice_no = i.invoice_no
        WHERE i.customer_id IS NOT NULL AND it.product_id IS NOT NULL AND {BILLED} AND {PERIOD}
        GROUP BY 1""").fetchall()
    return {c: set(ps) for c, ps in rows if len(set(ps)) >= 5}


def test_similar_customers_recall_and_precision(spark, source):
    sets = _customer_sets(source)
    ids = sorted(sets)
    truth = {}
    for a, b in combinations(ids, 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.6:
            truth[(a, b)] = j
    got = {(r.customer_a, r.customer_b): r.jaccard for r in reports.approx_similar_customers(spark, source).collect()}
    strong = {k for k, j in truth.items() if j >= 0.8}
    assert len(strong & set(got)) >= 0.9 * len(strong)
    assert all(k in truth and abs(truth[k] - j) < 1e-9 for k, j in got.items())


def _baskets(source):
    rows = duck(source).execute(f"""
        WITH b AS (SELECT DISTINCT branch_id, series, invoice_no FROM invoices i WHERE {BILLED} AND {PERIOD})
        SELECT b.branch_id, b.series, b.invoice_no, list(DISTINCT it.product_id) FILTER (WHERE it.product_id IS NOT NULL)
        FROM b LEFT JOIN invoice_items it USING (branch_id, series, invoice_no)
        GROUP BY 1, 2, 3""").fetchall()
    return [frozenset(r[3] or []) for r in rows]


def _frequent(baskets, min_support):
    n = len(baskets)
    need = min_support * n
    level = Counter(frozenset([p]) for b in baskets for p in b)
    out = {}
    while level:
        kept = {s: c for s, c in level.items() if c >= need}
        out.update(kept)
        items = sorted({p for s in kept for p in s})
        size = len(next(iter(kept))) + 1 if kept else 0
        cands = {frozenset(c) for s in kept for p in items if p not in s for c in [s | {p}]
                 if len(c) == size and all(frozenset(x) in kept for x in combinations(c, size - 1))}
        level = Counter({c: sum(1 for b in baskets if c <= b) for c in cands})
    return out, n


def test_frequent_sets_and_rules_match_brute_force(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    baskets = _baskets(source)
    truth, n = _frequent(baskets, 0.02)
    got = {frozenset(r["items"]): r.support_count for r in reports.frequent_product_sets(spark, source).collect()}
    assert got == truth
    rules = {}
    for s, c in truth.items():
        for y in s:
            x = s - {y}
            if x and c / truth[x] >= 0.2:
                rules[(x, y)] = (c / n, c / truth[x], (c / truth[x]) / (truth[frozenset([y])] / n))
    got_rules = {(frozenset(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
                 for r in reports.association_rules(spark, source).collect()}
    assert got_rules.keys() == rules.keys()
    assert all(abs(a - b) < 1e-9 for k in rules for a, b in zip(rules[k], got_rules[k]))


HALF_YEAR = EXTRACT_SETTINGS.customer_period
DEALT = {
    "customer_products": lambda i, lines, p: products.customer_products(i, lines, p, HALF_YEAR),
    "customer_top_items": lambda i, lines, p: products.customer_top_items(i, lines, p, HALF_YEAR),
    "favourite_products": lambda i, lines, p: products.favourite_products(products.customer_products(i, lines, p, HALF_YEAR)),
    "frequent_product_sets": lambda i, lines, p: baskets.frequent_product_sets(i, lines, HALF_YEAR),
    "association_rules": lambda i, lines, p: baskets.association_rules(i, lines, HALF_YEAR),
}


@pytest.mark.parametrize("report", DEALT)
def test_many_lines_are_dealt_over_more_tasks(spark, monkeypatch, report):
    keys = {"branch_id": 1, "series": "1"}
    invoices = frame(spark, "invoices", [
        {**keys, "invoice_no": i, "customer_id": i % 3, "issued_at": ts(2025, 3, 1), "status": "F"} for i in range(30)
    ])
    lines = frame(spark, "invoice_items", [
        {**keys, "invoice_no": i, "product_id": (i + k) % 5, "qty": money(k + 1)} for i in range(30) for k in range(3)
    ])
    catalogue = frame(spark, "products", [{"product_id": p, "description": f"item {p}", "manufacturer_id": p % 2} for p in range(5)])
    usual = sorted(map(str, DEALT[report](invoices, lines, catalogue).collect()))
    monkeypatch.setattr(products, "LINES_AT_ONCE", 5)
    assert usual and sorted(map(str, DEALT[report](invoices, lines, catalogue).collect())) == usual
    assert products.dealt_lines(lines, lines, "invoice_no").rdd.getNumPartitions() == 18
