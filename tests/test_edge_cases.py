"""Semantics that the delivered tables may not exercise, on tiny tables built here.

All names, ids and amounts below are made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import customer_period, day_period
from ledgerlens.operators import credit, customers, products, quotas, revenue, sellers
from tables import frame, money

AS_OF = datetime(2025, 6, 20, 12, 0)
CUSTOMER_PERIOD = customer_period(date(2025, 1, 1), date(2025, 6, 30))
CHANNEL_PERIOD = day_period(date(2025, 6, 1), date(2025, 6, 30))


def inv(**kw):
    base = {"branch_id": 0, "series": "1", "invoice_no": 1, "customer_id": 1, "seller_id": 1,
            "issued_at": datetime(2025, 6, 5, 10), "status": "F", "total": money(100)}
    base.update(kw)
    return base


def test_main_branch_only_for_kpis_but_not_for_top_sellers(spark):
    invoices = frame(spark, "invoices", [inv(invoice_no=1, total=money(100)),
                                         inv(invoice_no=2, branch_id=1, total=money(50))])
    sellers_df = frame(spark, "sellers", [{"seller_id": 1, "seller_name": "ANA", "blocked": 0}])
    assert revenue.month_kpis(invoices, AS_OF).first()["revenue"] == money(100)
    assert revenue.top_sellers(invoices, sellers_df, AS_OF).first()["revenue"] == money(150)


def test_period_end_bounds(spark):
    day = (2025, 6, 30)
    invoices = frame(spark, "invoices", [
        inv(invoice_no=1, customer_id=1, issued_at=datetime(*day, 0, 0)),
        inv(invoice_no=2, customer_id=2, issued_at=datetime(*day, 23, 59, 0)),
        inv(invoice_no=3, customer_id=3, issued_at=datetime(*day, 23, 59, 30)),
    ])
    assert customers.active_customer_count(invoices, CUSTOMER_PERIOD).first()[0] == 2
    headers = invoices.filter(CHANNEL_PERIOD.contains("issued_at"))
    assert headers.count() == 1


def test_lines_by_number_alone_attach_to_reused_numbers(spark):
    invoices = frame(spark, "invoices", [inv(branch_id=0, invoice_no=7, customer_id=1),
                                         inv(branch_id=1, invoice_no=7, customer_id=2)])
    items = frame(spark, "invoice_items", [
        {"branch_id": 0, "series": "1", "invoice_no": 7, "product_id": 10, "qty": money(1), "net_amount": money(5)},
        {"branch_id": 1, "series": "1", "invoice_no": 7, "product_id": 11, "qty": money(1), "net_amount": money(5)},
    ])
    prods = frame(spark, "products", [{"product_id": 10, "description": "A", "manufacturer_id": 1},
                                      {"product_id": 11, "description": "B", "manufacturer_id": 1}])
    by_number = products.customer_products(invoices, items, prods, CUSTOMER_PERIOD)
    assert by_number.count() == 4
    full = products.customer_products(invoices, items, prods, CUSTOMER_PERIOD, full_key=True)
    assert sorted((r.customer_id, r.product_id) for r in full.collect()) == [(1, 10), (2, 11)]


def test_three_average_tickets(spark):
    invoices = frame(spark, "invoices", [
        inv(series="1", invoice_no=7, total=money(100), issued_at=datetime(2025, 6, 2)),
        inv(series="2", invoice_no=7, total=None, issued_at=datetime(2025, 6, 3)),
    ])
    assert revenue.month_ratios(invoices, AS_OF).first()["avg_ticket"] == 50.0
    assert customers.average_ticket(invoices, CUSTOMER_PERIOD).first()["avg_ticket"] == 100.0
    custs = frame(spark, "customers", [{"customer_id": 1, "customer_name": "X"}])
    summary = customers.customer_period_summary(invoices, custs, CUSTOMER_PERIOD, AS_OF).first()
    assert summary["invoice_count"] == 1 and summary["avg_ticket"] == 100.0


def test_inactive_is_strictly_over_ninety_days(spark):
    invoices = frame(spark, "invoices", [
        inv(customer_id=1, issued_at=datetime(2025, 3, 22, 18)),  # 90 days before the as-of date
        inv(customer_id=2, invoice_no=2, issued_at=datetime(2025, 3, 21, 8)),  # 91 days
    ])
    assert customers.inactive_customer_count(invoices, AS_OF).first()[0] == 1


def test_credit_due_today_is_not_overdue(spark):
    custs = frame(spark, "customers", [{"customer_id": 1, "customer_name": "X", "credit_limit": None},
                                       {"customer_id": 2, "customer_name": "Y", "credit_limit": money(10)}])
    recs = frame(spark, "receivables", [
        {"customer_id": 1, "balance": money(40), "due_at": datetime(2025, 6, 20), "status": "a"},
    ])
    rows = {r.customer_id: r for r in credit.credit_status(recs, custs, AS_OF).collect()}
    assert rows[1]["status"] == credit.UP_TO_DATE and rows[1]["available_credit"] == money(-40)
    assert rows[2]["status"] == credit.NO_PENDING and rows[2]["headline_amount"] == 0


def test_affinity_counts_other_buyers_of_the_manufacturer(spark):
    purchases = spark.createDataFrame(
        [(1, 10, "A", 1, money(1), 1), (2, 10, "A", 1, money(1), 1), (2, 11, "B", 1, money(1), 1),
         (3, 11, "B", 1, money(1), 1)],
        "customer_id bigint, product_id bigint, description string, manufacturer_id bigint, "
        "qty decimal(28,4), purchase_count bigint",
    )
    rows = {(r.base, r.related): r.popularity
            for r in products.product_affinity(purchases).filter("customer_id = 1").collect()}
    assert rows == {("A", "B"): 2, ("A", "A"): 1}
    items = products.suggested_products(purchases).filter("customer_id = 1").first()["items"]
    assert items == ["B (Base: A)", "A (Base: A)"]


def test_favourite_labels_keep_special_characters_and_truncate(spark):
    purchases = spark.createDataFrame(
        [(1, 10, "A&B; 10mg", 1, money("2.7"), 1)],
        "customer_id bigint, product_id bigint, description string, manufacturer_id bigint, "
        "qty decimal(28,4), purchase_count bigint",
    )
    assert products.favourite_products(purchases).first()["items"] == ["A&B; 10mg (2 un)"]


def _quota_tables(spark, quota_rows, lines):
    sellers_df = frame(spark, "sellers", [{"seller_id": 1, "seller_name": "ANA", "blocked": 0}])
    prods = frame(spark, "products", [{"product_id": 10, "description": "A", "manufacturer_id": 5},
                                      {"product_id": 11, "description": "B", "manufacturer_id": 5}])
    q = frame(spark, "product_quotas", quota_rows)
    invoices = frame(spark, "invoices", [inv(invoice_no=1, issued_at=datetime(2025, 6, 10))])
    items = frame(spark, "invoice_items", lines)
    return q, sellers_df, prods, invoices, items


def test_quotas_without_sales_vanish_and_repeats_multiply(spark):
    line = {"branch_id": 0, "series": "1", "invoice_no": 1, "product_id": 10, "qty": money(4),
            "bonus_qty": None, "net_amount": money(8)}
    q, s, p, i, it = _quota_tables(spark, [
        {"seller_id": 1, "product_id": 10, "ref_year": 2025, "ref_month": 6, "quota": money(10)},
        {"seller_id": 1, "product_id": 10, "ref_year": 2025, "ref_month": 6, "quota": money(10)},
        {"seller_id": 1, "product_id": 11, "ref_year": 2025, "ref_month": 6, "quota": money(10)},
    ], [line])
    rows = quotas.product_quota_attainment(q, s, p, i, it, CHANNEL_PERIOD).collect()
    assert len(rows) == 1 and rows[0]["units"] == money(8) and rows[0]["status"] == quotas.PENDING
    totals = quotas.product_quota_totals(quotas.product_quota_attainment(q, s, p, i, it, CHANNEL_PERIOD)).first()
    assert (totals["quota"], totals["units"]) == (10, 8)
    coverage = {r.product_id: r.units for r in quotas.quota_coverage(q, i, it, CHANNEL_PERIOD).collect()}
    assert coverage == {10: money(4), 11: 0}


def test_manufacturer_units_lose_lines_with_null_bonus(spark):
    line = {"branch_id": 0, "series": "1", "invoice_no": 1, "product_id": 10, "qty": money(5),
            "bonus_qty": None, "net_amount": money(8)}
    _, s, p, i, it = _quota_tables(spark, [], [line])
    mfrs = frame(spark, "manufacturers", [{"manufacturer_id": 5, "manufacturer_name": "LAB"}])
    mq = frame(spark, "manufacturer_quotas", [
        {"seller_id": 1, "manufacturer_id": 5, "ref_year": 2025, "ref_month": 6, "quota": money(10)}])
    monthly = quotas.manufacturer_monthly_units(i, it, p, mfrs, s, CHANNEL_PERIOD)
    row = quotas.manufacturer_quota_attainment(monthly, mq).first()
    assert row["units"] is None and row["shortfall"] == 0 and row["status"] == quotas.PENDING
    assert row["attainment_pct"] is None


def test_search_repeats_revenue_per_bridge_row(spark):
    custs = frame(spark, "customers", [{"customer_id": 1, "customer_name": "Farmacia 12", "tax_id": "T1"}])
    bridge = frame(spark, "customer_sellers", [{"tax_id": "T1", "seller_id": 1}, {"tax_id": "T1", "seller_id": 1},
                                               {"tax_id": "T1", "seller_id": 2}])
    sellers_df = frame(spark, "sellers", [{"seller_id": 1, "seller_name": "X", "blocked": 0},
                                          {"seller_id": 2, "seller_name": "Y", "blocked": 0}])
    invoices = frame(spark, "invoices", [inv(total=money(100), issued_at=datetime(2025, 2, 1))])
    rows = {r.seller_name: r.revenue for r in
            customers.customer_search(invoices, custs, bridge, sellers_df, CUSTOMER_PERIOD, "12").collect()}
    assert rows == {"X": money(200), "Y": money(100)}

    def found(**options):
        return customers.customer_search(invoices, custs, bridge, sellers_df, CUSTOMER_PERIOD, **options).count()

    assert found(seller_id=987654) == 0  # named by no seller
    assert found(term="1%2") >= found(term="12") > 0
    assert found(term="_" * 500) == 0


def test_status_codes_ignore_case_and_trailing_spaces_only(spark):
    invoices = frame(spark, "invoices", [inv(invoice_no=1, status="f"), inv(invoice_no=2, status="F "),
                                         inv(invoice_no=3, status=" F"), inv(invoice_no=4, status=None)])
    assert revenue.month_kpis(invoices, AS_OF).first()["invoice_count"] == 2


def test_one_customer_equals_its_rows_in_the_all_customer_result(spark, data_dir):
    from ledgerlens.sources import load_tables
    t = load_tables(spark, f"{data_dir}/sf0.001")
    everyone = customers.customer_period_summary(t["invoices"], t["customers"], CUSTOMER_PERIOD, AS_OF)
    some_id = everyone.orderBy(F.desc("revenue")).first()["customer_id"]
    one = customers.customer_period_summary(t["invoices"], t["customers"], CUSTOMER_PERIOD, AS_OF, some_id)
    assert one.collect() == everyone.filter(F.col("customer_id") == some_id).collect()


def test_shares_and_totals_add_up(spark, data_dir):
    from ledgerlens.sources import load_tables
    t = load_tables(spark, f"{data_dir}/sf0.01")
    shares = revenue.top_seller_share(t["invoices"], t["sellers"], AS_OF).agg(F.sum("share_pct")).first()[0]
    assert abs(shares - 100.0) < 1e-9
    att = quotas.product_quota_attainment(t["product_quotas"], t["sellers"], t["products"], t["invoices"],
                                          t["invoice_items"], CHANNEL_PERIOD)
    sums = att.agg(F.sum("net_revenue"), F.sum("quota").cast("long"), F.sum("units").cast("long")).first()
    totals = quotas.product_quota_totals(att).first()
    assert (totals.net_revenue, totals.quota, totals.units) == tuple(sums)


def test_repartitioning_the_input_changes_nothing(spark, data_dir):
    from ledgerlens.sources import load_tables
    t = load_tables(spark, f"{data_dir}/sf0.001")
    a = sorted(customers.customer_rfm_scores(t["invoices"], AS_OF).collect())
    b = sorted(customers.customer_rfm_scores(t["invoices"].repartition(7, "invoice_no"), AS_OF).collect())
    assert a == b
    assert isinstance(a[0]["monetary"], Decimal)


def test_one_customer_calls_equal_the_all_customer_rows(spark, data_dir):
    from ledgerlens.sources import load_tables
    t = load_tables(spark, f"{data_dir}/sf0.01")
    inv, items, prods, custs, recs = (t[n] for n in ("invoices", "invoice_items", "products", "customers", "receivables"))
    busiest = (
        inv.filter(CUSTOMER_PERIOD.contains("issued_at")).groupBy("customer_id").count()
        .filter(F.col("customer_id").isNotNull()).orderBy(F.desc("count"), "customer_id").first()["customer_id"]
    )
    purchases = products.customer_products(inv, items, prods, CUSTOMER_PERIOD)
    pairs = [
        (lambda c: customers.customer_recent_months(inv, custs, AS_OF, customer_id=c)),
        (lambda c: customers.customer_monthly_revenue(inv, custs, CUSTOMER_PERIOD, customer_id=c)),
        (lambda c: credit.open_receivables(recs, custs, AS_OF, customer_id=c)),
        (lambda c: credit.credit_status(recs, custs, AS_OF, customer_id=c)),
        (lambda c: products.customer_products(inv, items, prods, CUSTOMER_PERIOD, customer_id=c)),
        (lambda c: products.customer_top_items(inv, items, prods, CUSTOMER_PERIOD, customer_id=c)),
        (lambda c: customers.customer_profile(custs, customer_id=c)),
    ]
    for report in pairs:
        one = sorted(map(tuple, report(busiest).collect()), key=repr)
        everyone = sorted(map(tuple, report(None).filter(F.col("customer_id") == busiest).collect()), key=repr)
        assert one == everyone and one
    # Affinity for one customer filters the base side only; its peers still count.
    one = sorted(map(tuple, products.product_affinity(purchases, busiest).collect()), key=repr)
    everyone = sorted(map(tuple, products.product_affinity(purchases).filter(F.col("customer_id") == busiest).collect()),
                      key=repr)
    assert one == everyone and one


def test_full_key_option_drops_other_invoices_lines(spark, data_dir):
    from ledgerlens.sources import load_tables
    t = load_tables(spark, f"{data_dir}/sf0.001")
    args = (t["invoices"], t["invoice_items"], t["products"], t["manufacturers"], t["sellers"], CHANNEL_PERIOD)
    loose = quotas.manufacturer_monthly_units(*args).agg(F.sum("units")).first()[0] or 0
    strict = quotas.manufacturer_monthly_units(*args, full_key=True).agg(F.sum("units")).first()[0] or 0
    assert strict <= loose
    top = products.customer_top_items(t["invoices"], t["invoice_items"], t["products"], CUSTOMER_PERIOD, full_key=True)
    assert top.groupBy("customer_id").count().filter("count > 10").count() == 0
