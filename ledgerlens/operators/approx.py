"""Approximate answers with stated error bounds, for questions whose exact form needs a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import Period, billed, month_label
from ledgerlens.operators.products import INVOICE_KEY, billed_headers, header_lines
from ledgerlens.sources.storage import ensure_checkpoint_dir


def approx_active_customers_by_month(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct billed customers per month from HyperLogLog++ sketches (relative std. dev. ``rsd``).

    Each task keeps one small sketch per month, so no (month, customer) shuffle is needed.
    """
    return (
        invoices.filter(billed("status") & F.col("customer_id").isNotNull())
        .groupBy(month_label("issued_at").alias("period"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def approx_invoice_total_quantiles(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of billed invoice totals per month (Greenwald-Khanna).

    The rank error is at most 1/``accuracy`` of the month's rows and every estimate is a real total.
    """
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        invoices.filter(billed("status") & F.col("total").isNotNull())
        .groupBy(month_label("issued_at").alias("period"))
        .agg(q.alias("q"))
        .select("period", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_products(invoices: DataFrame, items: DataFrame, period: Period, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of billed lines in the period, with their share.

    The catalogue is bounded, so a map-side combined count per product is as cheap as a sketch
    (each task ships at most one row per product) and the shares it gives are exact.
    """
    headers = billed_headers(invoices, period, customers_only=False).select(*INVOICE_KEY)
    lines = header_lines(headers, items.select(*INVOICE_KEY, "product_id"), full_key=True)
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    ensure_checkpoint_dir(invoices.sparkSession)
    counts = counts.checkpoint(eager=True)
    # The total is one number, read from the small per-product table.
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (
        counts.filter(F.col("product_id").isNotNull())
        .select("product_id", (F.col("n") / F.lit(max(total, 1))).alias("est_share"))
        .filter(F.col("est_share") >= min_share)
    )


def _seeded_hash(seed: int):
    """One member of a hash family: element -> xxhash64(element, seed)."""
    def h(p):
        return F.xxhash64(p, F.lit(seed))
    return h


def approx_similar_customers(invoices: DataFrame, items: DataFrame, period: Period, min_products: int = 5,
                             threshold: float = 0.8, rows_per_band: int = 5, bands: int = 20,
                             seed: int = 7) -> DataFrame:
    """Customer pairs with nearly the same product sets, by MinHash with banding (LSH).

    1. Customers with identical sets are merged into one set first: they pair with each other at
       similarity 1 and need hashing only once.
    2. Each distinct set gets ``rows_per_band * bands`` min-hashes (built-in xxhash64, JVM side).
       Two sets are candidates when all hashes of some band agree; with 5 x 20, a pair at
       similarity 0.8 is found with probability above 0.999 and one at 0.3 below 0.05.
    3. Candidates are scored with the exact Jaccard similarity and kept at ``threshold`` or above.
    """
    headers = billed_headers(invoices, period).select("customer_id", *INVOICE_KEY)
    lines = items.filter(F.col("product_id").isNotNull()).select(*INVOICE_KEY, "product_id")
    owned = header_lines(headers, lines, full_key=True).select("customer_id", "product_id").distinct()
    sets = (
        owned.groupBy("customer_id")
        .agg(F.array_sort(F.collect_list("product_id")).alias("products"))
        .filter(F.size("products") >= min_products)
        .withColumn("set_id", F.xxhash64("products"))
    )
    members = sets.select("set_id", "customer_id")
    distinct_sets = sets.select("set_id", "products").dropDuplicates(["set_id"])
    n_hashes = rows_per_band * bands
    signature = distinct_sets.select(
        "set_id",
        F.array(*[F.array_min(F.transform("products", _seeded_hash(seed * 1000 + i))) for i in range(n_hashes)]).alias("sig"),
    )
    band_keys = signature.select(
        "set_id",
        F.posexplode(F.array(*[
            F.xxhash64(F.slice("sig", b * rows_per_band + 1, rows_per_band)) for b in range(bands)
        ])).alias("band", "bucket"),
    )
    a = band_keys.select("band", "bucket", F.col("set_id").alias("set_a"))
    b = band_keys.select("band", "bucket", F.col("set_id").alias("set_b"))
    candidates = a.join(b, ["band", "bucket"]).filter(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()
    pa = distinct_sets.select(F.col("set_id").alias("set_a"), F.col("products").alias("pa"))
    pb = distinct_sets.select(F.col("set_id").alias("set_b"), F.col("products").alias("pb"))
    scored = candidates.join(pa, "set_a").join(pb, "set_b").select(
        "set_a", "set_b",
        (F.size(F.array_intersect("pa", "pb")) / F.size(F.array_union("pa", "pb"))).alias("jaccard"),
    ).filter(F.col("jaccard") >= threshold)
    across = (
        scored.join(members.withColumnRenamed("set_id", "set_a").withColumnRenamed("customer_id", "c1"), "set_a")
        .join(members.withColumnRenamed("set_id", "set_b").withColumnRenamed("customer_id", "c2"), "set_b")
        .select(F.least("c1", "c2").alias("customer_a"), F.greatest("c1", "c2").alias("customer_b"), "jaccard")
    )
    # Customers sharing one exact set are all pairs of that set, at similarity 1.
    same = (
        members.withColumnRenamed("customer_id", "customer_a")
        .join(members.withColumnRenamed("customer_id", "customer_b"), "set_id")
        .filter(F.col("customer_a") < F.col("customer_b"))
        .select("customer_a", "customer_b", F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(same)


BILLED_SQL = "upper(rtrim(status)) = 'F'"

APPROX_ACTIVE_CUSTOMERS_BY_MONTH_EXACT_SQL = f"""
SELECT strftime(issued_at, '%Y/%m') AS period, CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS customers_estimate
FROM invoices WHERE customer_id IS NOT NULL AND {BILLED_SQL} GROUP BY 1
"""
