"""Buyers per set of manufacturers, where one description comes from many of them.  All rows are made up."""

from itertools import combinations

from ledgerlens.operators import products
from ledgerlens.sources.storage import ensure_checkpoint_dir

PAIRS = list(combinations(range(8), 2))


def test_buyers_of_overlapping_sets_are_counted_once(spark):
    ensure_checkpoint_dir(spark)
    # Customer i buys description 1 from pair i of the manufacturers; every third also description 2 from the first.
    bought = [(i, 1, list(pair)) for i, pair in enumerate(PAIRS)] + [(i, 2, [pair[0]]) for i, pair in enumerate(PAIRS) if i % 3 == 0]
    makers = sorted({tuple(m) for _, _, m in bought})
    base = spark.createDataFrame(bought, "customer_id bigint, base_id bigint, mset array<bigint>")
    sets = spark.createDataFrame([(i, list(m)) for i, m in enumerate(makers)], "set_id bigint, mset array<bigint>")
    expected = {}
    for i, members in enumerate(makers):
        for related in (1, 2):
            buyers = {c for c, d, m in bought if d == related and set(m) & set(members)}
            if buyers:
                expected[i, related] = len(buyers)
    rows = products._set_buyers(base, sets).collect()
    assert len(rows) == len(expected)
    assert {(r["set_id"], r["related_id"]): r["buyers"] for r in rows} == expected


def test_suggestions_carry_no_more_bases_than_they_need(spark):
    # Ten customers buy the same six descriptions of one manufacturer.
    purchases = spark.createDataFrame(
        [(c, f"item {d}", 7) for c in range(10) for d in range(6)], "customer_id bigint, description string, manufacturer_id bigint"
    )
    scored, _ = products._affinity_ids(purchases, keep_top=2)
    assert {tuple(r["bases"]) for r in scored.collect()} == {(1, 2)}
    items = {tuple(r["items"]) for r in products.suggested_products(purchases, 2).collect()}
    assert items == {("item 0 (Base: item 0)", "item 0 (Base: item 1)")}


def test_only_leading_manufacturer_sets_meet_their_descriptions(spark):
    # The second highest count is 7, so 6 can still tie with it and 5 can't.
    rows = [(1, s, most) for s, most in enumerate([9, 7, 6, 5, 1])] + [(2, 0, 3)]
    baskets = spark.createDataFrame(rows, "customer_id bigint, set_id bigint, most bigint")
    kept = {(r["customer_id"], r["set_id"]) for r in products._leading_sets(baskets, 2).collect()}
    assert kept == {(1, 0), (1, 1), (1, 2), (2, 0)}
