"""What customers buy: product totals, affinity-based suggestions, favourites and price checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import Period, billed, month_label, share_pct
from ledgerlens.functions.ranking import global_position
from ledgerlens.sources.storage import Scratch, ensure_checkpoint_dir

MONEY_SUM = "decimal(28,4)"
# Rows of one key handled together when the key fans out into many more.
SALT_ROWS = 1024
# Invoice lines that one task joins and sums up.
LINES_AT_ONCE = 1_000_000
INVOICE_KEY = ["branch_id", "series", "invoice_no"]


def billed_headers(invoices: DataFrame, period: Period, customers_only: bool = True) -> DataFrame:
    """Billed invoice headers in the period (with a customer when ``customers_only``)."""
    rows = invoices.filter(billed("status") & period.contains("issued_at"))
    if customers_only:
        rows = rows.filter(F.col("customer_id").isNotNull())
    return rows


def dealt_lines(rows: DataFrame, items: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over more tasks than usual where ``items``, the lines they come from, are very many.

    A task's memory then has a bound, however long the history is.
    """
    tasks = -(-items.count() // LINES_AT_ONCE)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows


def header_lines(headers: DataFrame, items: DataFrame, full_key: bool, few: bool = False) -> DataFrame:
    """Header-line pairs.  By number alone a reused number also attaches other invoices' lines.

    ``few`` says that the headers are those of one customer, which lines can meet without a shuffle.
    """
    keys = INVOICE_KEY if full_key else ["invoice_no"]
    lines = items if full_key else items.drop("branch_id", "series")
    return headers.join(lines if few else dealt_lines(lines, items, *keys), keys)


def customer_products(invoices: DataFrame, items: DataFrame, products: DataFrame, period: Period,
                      full_key: bool = False, customer_id: int | None = None) -> DataFrame:
    """Billed quantity (without bonus) and distinct invoice numbers per customer and product."""
    headers = billed_headers(invoices, period).select("customer_id", *INVOICE_KEY)
    if customer_id is not None:
        headers = headers.filter(F.col("customer_id") == F.lit(customer_id))
    pairs = header_lines(headers, items.select(*INVOICE_KEY, "product_id", "qty"), full_key, customer_id is not None)
    # Aggregate before meeting the product catalogue, whose key is unique.
    per_product = dealt_lines(pairs, items, "customer_id", "product_id").groupBy("customer_id", "product_id").agg(
        F.sum("qty").alias("qty"), F.count_distinct("invoice_no").alias("purchase_count")
    )
    return per_product.join(products.select("product_id", "description", "manufacturer_id"), "product_id").select(
        "customer_id", "product_id", "description", "manufacturer_id", "qty", "purchase_count"
    )


def _ids(values: DataFrame, column: str, name: str) -> DataFrame:
    """Dense ids in ascending order of ``column`` (NULL first), so ordering by id orders by value."""
    distinct = values.select(column).distinct()
    return global_position(distinct, [F.asc_nulls_first(column)], name=name)


def _set_buyers(base: DataFrame, sets: DataFrame) -> DataFrame:
    """How many customers bought each related description from any manufacturer of a set.

    ``base`` has each customer's descriptions with the sorted set ``mset`` of manufacturers it bought
    them from.  Most descriptions have one manufacturer, whose buyers are the answer for every set that
    holds it.  For the others, customers with equal ``mset`` are counted together, and so are sets that
    hold the same manufacturers of a description; only those two short lists meet.
    """
    width = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    takers = base.groupBy(F.col("base_id").alias("related_id"), "mset").agg(F.count(F.lit(1)).alias("n"))
    offers = (
        takers.select("related_id", F.explode("mset").alias("manufacturer_id"), "n")
        .groupBy("manufacturer_id", "related_id").agg(F.sum("n").alias("n"))
        .withColumn("makers", F.count(F.lit(1)).over(Window.partitionBy("related_id")))
    )
    # ``offers`` has at most one row per (manufacturer, description) of the catalogue, so it is
    # broadcast; the sets are spread over the full width because each fans out to many rows.
    members = sets.select("set_id", F.explode("mset").alias("manufacturer_id")).repartition(width, "set_id")
    met = members.join(F.broadcast(offers), "manufacturer_id")
    sole = met.filter(F.col("makers") == 1).select("set_id", "related_id", F.col("n").alias("buyers"))
    shared = met.filter(F.col("makers") > 1).groupBy("set_id", "related_id").agg(
        F.array_sort(F.collect_list("manufacturer_id")).alias("sellers")
    )
    groups = shared.select("related_id", "sellers").distinct().checkpoint()
    # A description with very many such groups is dealt over several tasks.
    salts = groups.groupBy("related_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(SALT_ROWS)).cast("int").alias("n_salt"))
    asked = groups.join(salts, "related_id").select(
        "related_id", "sellers", F.pmod(F.xxhash64("sellers"), F.col("n_salt")).cast("int").alias("salt")
    ).repartition(width, "related_id", "salt")
    dealt = takers.join(salts, "related_id").select(
        "related_id", "mset", "n", F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt")
    ).repartition(width, "related_id", "salt")
    counted = (
        asked.join(dealt, ["related_id", "salt"]).filter(F.arrays_overlap("sellers", "mset"))
        .groupBy("related_id", "sellers").agg(F.sum("n").alias("buyers"))
    )
    return sole.unionByName(shared.join(counted, ["related_id", "sellers"]).select("set_id", "related_id", "buyers"))


def _leading_sets(baskets: DataFrame, n: int) -> DataFrame:
    """The manufacturer sets that can hold one of a customer's ``n`` most popular related descriptions.

    ``most`` is the highest buyer count in a set.  The set then has a description with that
    popularity or one less, so a set that is more than one below the customer's ``n``-th highest
    count loses to ``n`` others.
    """
    per_customer = Window.partitionBy("customer_id")
    ranked = baskets.withColumn("_rn", F.row_number().over(per_customer.orderBy(F.desc("most"))))
    nth = F.max(F.when(F.col("_rn") == n, F.col("most"))).over(per_customer)
    return ranked.withColumn("_cut", nth).filter(F.col("_cut").isNull() | (F.col("most") >= F.col("_cut") - 1)).drop("_rn", "_cut")


def _affinity_ids(purchases: DataFrame, customer_id: int | None = None, keep_top: int | None = None):
    """Popularity of related descriptions per customer and manufacturer set, and the description ids.

    The rows are (customer_id, bases, related_id, popularity).  All bases of a customer that share a
    manufacturer set have the same related descriptions, so each is scored once and ``bases`` lists
    them in ascending order; exploding it gives the affinity rows.

    Descriptions and manufacturer sets are replaced by integer ids up front, so the large joins
    shuffle numbers instead of long names.

    With ``keep_top`` only the related descriptions that can still reach a customer's top
    ``keep_top`` are kept: popularity is the buyer count of the set or one less, so anything more
    than one below a set's ``keep_top``-th count loses to at least ``keep_top`` others of the
    same base.  For the same reason ``bases`` then ends after ``keep_top``, and sets that
    ``_leading_sets`` rules out are dropped before they meet their related descriptions.
    """
    spark = purchases.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    scratch = Scratch(spark, "affinity")
    # Purchases, their ids and the bases feed many joins below, so each is computed once.
    bought = scratch.store(
        purchases.filter(F.col("manufacturer_id").isNotNull()).select("customer_id", "description", "manufacturer_id"), "purchases"
    )
    descriptions = scratch.store(_ids(bought, "description", "desc_id"), "descriptions")
    p = bought.join(F.broadcast(descriptions), bought["description"].eqNullSafe(descriptions["description"])).select(
        "customer_id", "desc_id", "manufacturer_id"
    ).repartition(width, "customer_id").distinct().checkpoint()
    scratch.remove("purchases")
    # The manufacturer set of each (customer, base).  Almost all have one or two members, which a
    # plain count/min/max aggregation pins down; only larger sets are collected as arrays.
    shape = p.groupBy("customer_id", F.col("desc_id").alias("base_id")).agg(
        F.count(F.lit(1)).alias("n_m"), F.min("manufacturer_id").alias("m_lo"), F.max("manufacturer_id").alias("m_hi")
    )
    larger = (
        p.withColumnRenamed("desc_id", "base_id")
        .join(shape.filter(F.col("n_m") > 2).select("customer_id", "base_id"), ["customer_id", "base_id"])
        .groupBy("customer_id", "base_id").agg(F.array_sort(F.collect_set("manufacturer_id")).alias("m_all"))
    )
    everyone = shape.join(larger, ["customer_id", "base_id"], "left").select(
        "customer_id", "base_id",
        F.when(F.col("n_m") == 1, F.array("m_lo"))
        .when(F.col("n_m") == 2, F.array("m_lo", "m_hi"))
        .otherwise(F.col("m_all")).alias("mset"),
    ).repartition(width, "customer_id").checkpoint()
    base = everyone if customer_id is None else everyone.filter(F.col("customer_id") == F.lit(customer_id))
    sets = scratch.store(_ids(base, "mset", "set_id"), "sets")
    buyers = _set_buyers(everyone, sets)
    if keep_top is not None:
        per_set = Window.partitionBy("set_id")
        buyers = (
            buyers.withColumn("_rn", F.row_number().over(per_set.orderBy(F.desc("buyers"), "related_id")))
            .withColumn("_cut", F.max(F.when(F.col("_rn") == keep_top, F.col("buyers"))).over(per_set))
            .filter(F.col("_cut").isNull() | (F.col("buyers") >= F.col("_cut") - 1))
            .drop("_rn", "_cut")
        )
        buyers = scratch.store(buyers, "buyers")

    # Each customer's bases per set, and what it bought itself from the set's manufacturers.
    listed = F.array_sort(F.collect_list("base_id"))
    baskets = base.groupBy("customer_id", "mset").agg(
        (listed if keep_top is None else F.slice(listed, 1, keep_top)).alias("bases")
    )
    if keep_top is not None:
        most = buyers.groupBy("set_id").agg(F.max("buyers").alias("most"))
        most = scratch.store(sets.join(most, "set_id").select("mset", "most"), "most-buyers")
        baskets = _leading_sets(baskets.join(most, "mset"), keep_top).drop("most")
    own = (
        baskets.select("customer_id", "mset", F.explode("mset").alias("manufacturer_id"))
        .join(p, ["customer_id", "manufacturer_id"])
        .groupBy("customer_id", "mset").agg(F.collect_set("desc_id").alias("own"))
    )
    baskets = baskets.join(own, ["customer_id", "mset"]).join(sets, "mset").drop("mset")

    # A popular set meets many customers and fans out into most of the output: its customers are
    # spread over enough salt buckets that each holds about SALT_ROWS bases.  Both sides are dealt by
    # (set, salt), and the rows that they fan out to are neither shuffled nor sorted.
    salts = base.groupBy("mset").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(SALT_ROWS)).cast("int").alias("n_salt")
    ).join(sets, "mset").select("set_id", "n_salt")
    salted_baskets = baskets.join(salts, "set_id").select(
        "set_id", F.pmod(F.xxhash64("customer_id"), F.col("n_salt")).cast("int").alias("salt"), "customer_id", "bases", "own"
    ).repartition(width, "set_id", "salt")
    salted_buyers = buyers.join(salts, "set_id").select(
        "set_id", F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt"), "related_id", "buyers"
    ).repartition(width, "set_id", "salt")
    popularity = F.col("buyers") - F.array_contains("own", F.col("related_id")).cast("long")
    scored = (
        salted_baskets.join(salted_buyers, ["set_id", "salt"])
        .select("customer_id", "bases", "related_id", popularity.alias("popularity"))
        .filter(F.col("popularity") > 0)
    )
    return scored, descriptions


def _with_names(rows: DataFrame, descriptions: DataFrame) -> DataFrame:
    names = F.broadcast(descriptions)
    return (
        rows.join(names.select(F.col("desc_id").alias("base_id"), F.col("description").alias("base")), "base_id")
        .join(names.select(F.col("desc_id").alias("related_id"), F.col("description").alias("related")), "related_id")
    )


def product_affinity(purchases: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Descriptions other customers bought from the manufacturers of each description a customer bought.

    ``purchases`` is :func:`customer_products`.  popularity is the number of *other* customers
    who bought ``related`` from a manufacturer the customer bought ``base`` from.

    Instead of pairing customers inside a manufacturer (quadratic in its buyers), buyers are
    counted once per distinct manufacturer set: a description can come from several manufacturers,
    so each (customer, base) carries the sorted set S of its manufacturers; buyers of each related
    description are counted per distinct S, and the customer itself is subtracted when it is among
    them.  Descriptions compare exactly and a NULL description is a value of its own.
    """
    scored, descriptions = _affinity_ids(purchases, customer_id)
    rows = scored.select("customer_id", F.explode("bases").alias("base_id"), "related_id", "popularity")
    return _with_names(rows, descriptions).select("customer_id", "base", "related", "popularity")


def _ranked_labels(df: DataFrame, order: list, n: int, label) -> DataFrame:
    """Top ``n`` rows per customer as an ordered list of labels; NULL labels keep their slot."""
    w = Window.partitionBy("customer_id").orderBy(*order)
    top = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    lists = top.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_rank"), label.alias("label")))).alias("_ranked")
    )
    items = F.filter(F.transform("_ranked", lambda x: x["label"]), lambda x: x.isNotNull())
    return lists.select("customer_id", items.alias("items")).filter(F.size("items") > 0)


def favourite_products(purchases: DataFrame, n: int = 5) -> DataFrame:
    """Each customer's ``n`` most bought products as ``<description> (<whole qty> un)`` labels."""
    label = F.trim(F.concat(F.col("description"), F.lit(" ("), F.col("qty").cast("long").cast("string"), F.lit(" un)")))
    return _ranked_labels(purchases, [F.desc_nulls_last("qty"), F.asc("product_id")], n, label)


def suggested_products(purchases: DataFrame, n: int = 5, customer_id: int | None = None) -> DataFrame:
    """Each customer's ``n`` most popular related descriptions as ``<related> (Base: <base>)`` labels.

    Candidates are :func:`product_affinity` rows; ties go to the smaller related, then base
    description (NULL first).  The ranking runs on order-preserving description ids, and names are
    attached only to the kept rows.

    Rows are ranked per manufacturer set first: every set ahead of a row's own puts at least one
    row, that of its first base, ahead of it, so the first ``n`` sets hold the first ``n`` rows.
    """
    scored, descriptions = _affinity_ids(purchases, customer_id, keep_top=n)

    def first_rows(rows: DataFrame, base: str) -> DataFrame:
        w = Window.partitionBy("customer_id").orderBy(F.desc("popularity"), "related_id", base)
        return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)

    sets = first_rows(scored.withColumn("first_base", F.col("bases")[0]), "first_base")
    top = first_rows(sets.select("customer_id", F.explode("bases").alias("base_id"), "related_id", "popularity"), "base_id")
    named = _with_names(top, descriptions)
    label = F.trim(F.concat(F.col("related"), F.lit(" (Base: "), F.col("base"), F.lit(")")))
    return _ranked_labels(named, [F.asc("_rn")], n, label)


def customer_top_items(invoices: DataFrame, items: DataFrame, products: DataFrame, period: Period,
                       n: int = 10, customer_id: int | None = None, full_key: bool = False) -> DataFrame:
    """Each customer's ``n`` descriptions with the highest billed quantity; shared descriptions merge.

    Lines meet headers by number alone unless ``full_key`` asks for branch, series and number.
    """
    headers = billed_headers(invoices, period).select("customer_id", *INVOICE_KEY)
    if customer_id is not None:
        headers = headers.filter(F.col("customer_id") == F.lit(customer_id))
    pairs = header_lines(headers, items.select(*INVOICE_KEY, "product_id", "qty"), full_key, customer_id is not None)
    pairs = dealt_lines(pairs, items, "customer_id")
    per_product = pairs.groupBy("customer_id", "product_id").agg(F.sum("qty").alias("qty"))
    per_desc = (
        per_product.join(products.select("product_id", "description"), "product_id")
        .groupBy("customer_id", "description")
        .agg(F.sum("qty").alias("qty"))
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc_nulls_last("qty"), F.asc_nulls_first("description"))
    return (
        per_desc.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("customer_id", "description", F.col("qty").cast(MONEY_SUM).alias("qty"), F.col("rank").cast("int"))
    )


def manufacturer_revenue_share(invoices: DataFrame, items: DataFrame, products: DataFrame,
                               period: Period) -> DataFrame:
    """Net billed line value per manufacturer and month, with its share of the month."""
    headers = billed_headers(invoices, period, customers_only=False).select(
        *INVOICE_KEY, month_label("issued_at").alias("period")
    )
    pairs = header_lines(headers, items.select(*INVOICE_KEY, "product_id", "net_amount"), full_key=True)
    per_product = pairs.groupBy("period", "product_id").agg(F.sum("net_amount").alias("net_value"))
    per_mfr = (
        per_product.join(products.select("product_id", "manufacturer_id"), "product_id", "left")
        .groupBy("period", "manufacturer_id")
        .agg(F.sum("net_value").cast(MONEY_SUM).alias("net_value"))
    )
    month_total = F.sum("net_value").over(Window.partitionBy("period"))
    return per_mfr.withColumn("share_pct", share_pct(F.col("net_value"), month_total)).select(
        "period", "manufacturer_id", "net_value", "share_pct"
    )


def price_outlier_lines(invoices: DataFrame, items: DataFrame, period: Period, factor: float = 3.0) -> DataFrame:
    """Billed lines whose unit price is over ``factor`` times above or below the product's median.

    The exact median comes from global positions in (product, unit price) order, so a product with
    a tenth of all lines is spread over many tasks instead of being collected into one.
    """
    headers = billed_headers(invoices, period, customers_only=False).select(*INVOICE_KEY)
    lines = header_lines(
        headers, items.filter(F.col("qty").isNotNull() & (F.col("qty") > 0)), full_key=True
    ).select(
        *INVOICE_KEY, "product_id", "qty", "net_amount",
        (F.col("net_amount").cast("double") / F.col("qty").cast("double")).alias("unit_price"),
    )
    prices = lines.select("product_id", "unit_price")
    ranked = global_position(
        prices, [F.asc_nulls_first("product_id"), F.asc("unit_price")], name="pos"
    )
    bounds = ranked.groupBy("product_id").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    k = F.col("pos") - F.col("first") + 1
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    medians = (
        ranked.join(bounds, "product_id", "left")
        .filter((k == lower) | (k == upper))
        .groupBy("product_id")
        .agg(F.avg("unit_price").alias("median_price"))
    )
    # Null-safe: a line without a product is compared with the median of the other such lines.
    j = lines.join(medians, lines["product_id"].eqNullSafe(medians["product_id"])).drop(medians["product_id"])
    out = j.filter(
        (F.col("unit_price") > F.lit(factor) * F.col("median_price"))
        | (F.col("unit_price") < F.col("median_price") / F.lit(factor))
    )
    return out.select(*INVOICE_KEY, "product_id", "qty", "net_amount", "unit_price", "median_price")


BILLED_SQL = "upper(rtrim(i.status)) = 'F'"
PERIOD_SQL = "i.issued_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:00'"

CUSTOMER_TOP_ITEMS_SQL = f"""
SELECT customer_id, description, qty, CAST(rk AS INTEGER) AS rank FROM (
  SELECT i.customer_id, p.description, SUM(it.qty) AS qty,
         row_number() OVER (PARTITION BY i.customer_id
                            ORDER BY SUM(it.qty) DESC NULLS LAST, p.description ASC NULLS FIRST) AS rk
  FROM invoices i
  JOIN invoice_items it ON it.invoice_no = i.invoice_no
  JOIN products p ON p.product_id = it.product_id
  WHERE i.customer_id IS NOT NULL AND {BILLED_SQL} AND {PERIOD_SQL}
  GROUP BY 1, 2) t
WHERE rk <= 10
"""

MANUFACTURER_REVENUE_SHARE_SQL = f"""
WITH m AS (
  SELECT strftime(i.issued_at, '%Y/%m') AS period, p.manufacturer_id, SUM(it.net_amount) AS net_value
  FROM invoices i
  JOIN invoice_items it ON it.branch_id = i.branch_id AND it.series = i.series AND it.invoice_no = i.invoice_no
  LEFT JOIN products p ON p.product_id = it.product_id
  WHERE {BILLED_SQL} AND {PERIOD_SQL}
  GROUP BY 1, 2)
SELECT period, manufacturer_id, net_value,
       CASE WHEN SUM(net_value) OVER (PARTITION BY period) <> 0
            THEN CAST(net_value AS DOUBLE) / CAST(SUM(net_value) OVER (PARTITION BY period) AS DOUBLE) * 100 END
         AS share_pct
FROM m
"""

PRICE_OUTLIER_LINES_SQL = f"""
WITH l AS (
  SELECT it.branch_id, it.series, it.invoice_no, it.product_id, it.qty, it.net_amount,
         CAST(it.net_amount AS DOUBLE) / CAST(it.qty AS DOUBLE) AS unit_price
  FROM invoices i
  JOIN invoice_items it ON it.branch_id = i.branch_id AND it.series = i.series AND it.invoice_no = i.invoice_no
  WHERE it.qty IS NOT NULL AND it.qty > 0 AND {BILLED_SQL} AND {PERIOD_SQL}),
m AS (SELECT product_id, median(unit_price) AS median_price FROM l GROUP BY product_id)
SELECT l.*, m.median_price FROM l JOIN m ON m.product_id IS NOT DISTINCT FROM l.product_id
WHERE l.unit_price > 3 * m.median_price OR l.unit_price < m.median_price / 3
"""
