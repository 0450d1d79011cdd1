"""Learned reports: customer segments, product recommendations, churn risk and demand forecasts.

All training and scoring runs on Spark ML over DataFrames; only model-sized objects (k centres,
coefficients) ever reach the driver.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import Period, billed, days_between, ts_lit
from ledgerlens.functions.ranking import global_position
from ledgerlens.operators.products import INVOICE_KEY, header_lines
from ledgerlens.sources.storage import Scratch, ensure_checkpoint_dir


# Customer segments ---------------------------------------------------------------------------

def segment_features(invoices: DataFrame, period: Period, recency_to: date) -> DataFrame:
    """Value, frequency and recency of each buying customer, standardised to mean 0, std 1."""
    raw = (
        invoices.filter(billed("status") & F.col("customer_id").isNotNull() & period.contains("issued_at"))
        .groupBy("customer_id")
        .agg(
            F.log1p(F.coalesce(F.sum("total"), F.lit(0)).cast("double")).alias("v1"),
            F.log1p(F.count_distinct("branch_id", "series", "invoice_no").cast("double")).alias("v2"),
            (F.datediff(F.lit(recency_to), F.max("issued_at").cast("date")) / F.lit(30.0)).alias("v3"),
        )
    )
    # Six numbers (three means, three deviations) come back to standardise with.
    stats = raw.agg(*[F.avg(c).alias(f"m{c}") for c in ("v1", "v2", "v3")],
                    *[F.stddev_pop(c).alias(f"s{c}") for c in ("v1", "v2", "v3")]).first()

    def z(c: str) -> Column:
        mean, std = stats[f"m{c}"] or 0.0, stats[f"s{c}"] or 0.0
        return (F.col(c) - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)

    return raw.select("customer_id", z("v1").alias("x1"), z("v2").alias("x2"), z("v3").alias("x3"))


def _distances(centres: list[tuple[float, float, float]]) -> list[Column]:
    """Squared distance to each centre, as literal arithmetic (k is small and fixed)."""
    return [sum(((F.col(f"x{d + 1}") - F.lit(c[d])) ** 2 for d in range(3)), F.lit(0.0)) for c in centres]


def customer_segments_kmeans(invoices: DataFrame, period: Period, recency_to: date, k: int = 5,
                             seed: int = 11, tolerance: float = 1e-9) -> DataFrame:
    """k-means segments of buying customers, refined until the assignment is a fixed point.

    Spark ML k-means (k-means|| seeding) gives the first centres; then Lloyd rounds assign each customer
    to the nearest centre and move each centre to the mean of its members. They end when no customer's
    squared distance to its own centre exceeds that to another by more than ``tolerance``. Every other
    round shortens the distances, so an end is certain. Each round is two distributed passes over the
    features; only the k centres come back to the driver.
    """
    ensure_checkpoint_dir(invoices.sparkSession)
    feats = segment_features(invoices, period, recency_to).checkpoint(eager=True)
    vec = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    while True:
        distances = F.array(*_distances(centres))
        segment = F.array_position(distances, F.array_min(distances)) - 1
        assigned = feats.withColumn("segment", segment.cast("int"))
        rows = assigned.groupBy("segment").agg(*[F.avg(f"x{d}").alias(f"c{d}") for d in (1, 2, 3)]).collect()
        means = {r["segment"]: (r["c1"], r["c2"], r["c3"]) for r in rows}
        # A centre that lost all members keeps its place, so every segment stays available.
        centres = [means.get(i, centre) for i, centre in enumerate(centres)]
        distances = F.array(*_distances(centres))
        excess = assigned.agg(F.max(F.get(distances, F.col("segment")) - F.array_min(distances))).first()[0]
        if excess <= tolerance:
            return assigned.select("customer_id", "x1", "x2", "x3", "segment")


# Product recommendations ---------------------------------------------------------------------

def purchase_strength(invoices: DataFrame, items: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Positive quantity per customer and product, from billed invoices with ``start <= issued_at < end``."""
    headers = invoices.filter(
        billed("status") & F.col("customer_id").isNotNull()
        & (F.col("issued_at") >= ts_lit(start)) & (F.col("issued_at") < ts_lit(end))
    ).select("customer_id", *INVOICE_KEY)
    lines = items.filter(F.col("product_id").isNotNull()).select(*INVOICE_KEY, "product_id", "qty")
    return (
        header_lines(headers, lines, full_key=True)
        .groupBy("customer_id", "product_id")
        .agg(F.sum("qty").alias("strength"))
        .filter(F.col("strength") > 0)
    )


def popular_unbought(strength: DataFrame, n: int = 10) -> DataFrame:
    """Each customer's ``n`` most popular products it has not bought itself, exactly and without pairing
    customers with the catalogue. Popularity is the number of buyers, then the quantity they bought, then
    the smaller id.

    Products get global popularity ranks.  If a customer's bought ranks are r_1 < ... < r_m, then
    r_i - i unbought products precede r_i, so its k-th unbought product has rank
    k + #{i : r_i - i < k}; that is evaluated on the customer's own array of ranks.
    """
    popularity = strength.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"), F.sum("strength").alias("qty"))
    ranks = global_position(popularity, [F.desc("buyers"), F.desc("qty"), F.asc("product_id")], name="prank")
    bought = strength.select("customer_id", "product_id").join(ranks.select("product_id", "prank"), "product_id")
    per_user = bought.groupBy("customer_id").agg(F.array_sort(F.collect_list("prank")).alias("ranks"))
    gaps = F.transform("ranks", lambda r, i: r - (i + 1))
    picks = per_user.select("customer_id", gaps.alias("gaps"), F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rank"))
    picks = picks.select(
        "customer_id", "rank",
        (F.col("rank") + F.size(F.filter("gaps", lambda g: g < F.col("rank")))).alias("prank"),
    )
    return picks.join(ranks.select("prank", "product_id"), "prank").select(
        "customer_id", F.col("rank").cast("int"), "product_id"
    )


def product_recommendations(invoices: DataFrame, items: DataFrame, start: datetime, end: datetime,
                            n: int = 10) -> DataFrame:
    """``n`` products per customer it has not bought, learned from purchases with ``start <= issued_at < end``."""
    ensure_checkpoint_dir(invoices.sparkSession)
    return popular_unbought(purchase_strength(invoices, items, start, end).checkpoint(), n)


# Churn risk ----------------------------------------------------------------------------------

def churn_features(invoices: DataFrame, items: DataFrame, receivables: DataFrame, customers: DataFrame,
                   cutoff: datetime) -> DataFrame:
    """Behaviour of each customer up to ``cutoff`` only: invoices, lines, receivables and credit."""
    cut = ts_lit(cutoff)
    before = invoices.filter(
        billed("status") & F.col("customer_id").isNotNull() & (F.col("issued_at") < cut)
    )
    age = days_between(cut, F.col("issued_at"))
    inv = before.groupBy("customer_id").agg(
        days_between(cut, F.max("issued_at")).cast("double").alias("recency_days"),
        days_between(cut, F.min("issued_at")).cast("double").alias("tenure_days"),
        F.count_distinct(*INVOICE_KEY).cast("double").alias("frequency"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("monetary"),
        F.count_distinct(F.trunc("issued_at", "month")).cast("double").alias("active_months"),
        F.count(F.when(age <= 90, F.lit(1))).cast("double").alias("invoices_90d"),
        F.count(F.when(age <= 180, F.lit(1))).cast("double").alias("invoices_180d"),
        F.count(F.when((age > 180) & (age <= 365), F.lit(1))).cast("double").alias("invoices_prior_180d"),
    )
    lines = header_lines(before.select("customer_id", *INVOICE_KEY), items.select(*INVOICE_KEY, "product_id", "qty"),
                         full_key=True)
    line_feats = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.count_distinct("product_id").cast("double").alias("products"),
    )
    rec = receivables.filter(F.col("due_at") < cut).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("receivables"),
        F.coalesce(F.sum("balance"), F.lit(0)).cast("double").alias("receivable_balance"),
    )
    credit = customers.select("customer_id", F.coalesce(F.col("credit_limit"), F.lit(0)).cast("double").alias("credit_limit"))
    j = inv.join(line_feats, "customer_id", "left").join(rec, "customer_id", "left").join(credit, "customer_id", "left")
    return j.na.fill(0.0)


CHURN_FEATURES = ["recency_days", "tenure_days", "frequency", "monetary", "active_months", "invoices_90d",
                  "invoices_180d", "invoices_prior_180d", "lines", "products", "receivables",
                  "receivable_balance", "credit_limit"]


def churn_labels(invoices: DataFrame, cutoff: datetime, horizon_end: datetime) -> DataFrame:
    """churned = 1 for a customer billed before ``cutoff`` but not from ``cutoff`` to ``horizon_end``."""
    b = invoices.filter(billed("status") & F.col("customer_id").isNotNull())
    return b.groupBy("customer_id").agg(
        F.max(F.when(F.col("issued_at") < ts_lit(cutoff), F.lit(1))).alias("seen"),
        F.max(F.when(F.col("issued_at").between(ts_lit(cutoff), ts_lit(horizon_end)), F.lit(1))).alias("stayed"),
    ).filter(F.col("seen") == 1).select(
        "customer_id", F.when(F.col("stayed") == 1, F.lit(0)).otherwise(F.lit(1)).alias("churned")
    )


CHURN_MODEL_FEATURES = ["recency_days", "frequency", "active_months"]


def churn_risk_model(invoices: DataFrame, items: DataFrame, receivables: DataFrame, customers: DataFrame,
                     cutoff: datetime, horizon_end: datetime, holdout_modulus: int = 5,
                     features: list[str] | None = None, reg: float = 0.01) -> DataFrame:
    """Probability that a customer who bought before ``cutoff`` stops buying up to ``horizon_end``.

    Logistic regression on standardised log recency, frequency and active months learns from the
    customers outside the hold-out (``customer_id`` modulo ``holdout_modulus`` is not 0) and scores
    the hold-out.  The wider feature set of :func:`churn_features` is available through
    ``features``; on small books it overfits, so the compact set is the default.
    """
    cols = features or CHURN_MODEL_FEATURES
    ensure_checkpoint_dir(invoices.sparkSession)
    # One row per customer, read by every pass of the fit and by the scoring.
    data = churn_labels(invoices, cutoff, horizon_end).join(
        churn_features(invoices, items, receivables, customers, cutoff), "customer_id"
    ).select("customer_id", "churned", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in cols]).checkpoint()
    holdout = (F.col("customer_id") % holdout_modulus) == 0
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="churned", featuresCol="features", regParam=reg),
    ])
    # Read back without its training summary, which holds the session and can't always be sent to tasks.
    path = f"{Scratch(invoices.sparkSession, 'churn-model').folder}/model"
    pipeline.fit(data.filter(~holdout)).save(path)
    model = PipelineModel.load(path)
    return model.transform(data.filter(holdout)).select(
        "customer_id", F.col("churned").cast("int"),
        vector_to_array("probability")[1].alias("churn_probability"),
    )


# Demand forecast -----------------------------------------------------------------------------

def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def monthly_product_units(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Billed units (qty + bonus, NULLs as 0) per product and month index (year * 12 + month - 1)."""
    headers = invoices.filter(billed("status")).select(*INVOICE_KEY, _month_index(F.col("issued_at")).alias("m"))
    lines = items.select(*INVOICE_KEY, "product_id",
                         (F.coalesce(F.col("qty"), F.lit(0)) + F.coalesce(F.col("bonus_qty"), F.lit(0))).alias("units"))
    return (
        header_lines(headers, lines, full_key=True)
        .groupBy("product_id", "m")
        .agg(F.sum("units").cast("double").alias("units"))
    )


LAGS = 12
FORECAST_FEATURES = ["lag1", "lag2", "lag3", "mean3", "mean6", "mean12", "lag12", "months_sold"]


def _lag_features(monthly: DataFrame, active_within: int = 3) -> DataFrame:
    """For each (product, target month t): lags and moving means of the 12 months before t.

    Each monthly row is sent to the 12 later months it describes (a bounded explode), then folded
    back with conditional sums; only products sold in the ``active_within`` months before t stay.
    """
    spread = monthly.select("product_id", "units", F.col("m"),
                            F.explode(F.sequence(F.lit(1), F.lit(LAGS))).alias("d"))
    spread = spread.withColumn("t", F.col("m") + F.col("d"))

    def lag(k: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("d") == k, F.col("units"))), F.lit(0.0))

    def mean(k: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("d") <= k, F.col("units"))), F.lit(0.0)) / F.lit(float(k))

    feats = spread.groupBy("product_id", "t").agg(
        lag(1).alias("lag1"), lag(2).alias("lag2"), lag(3).alias("lag3"),
        mean(3).alias("mean3"), mean(6).alias("mean6"), mean(12).alias("mean12"), lag(12).alias("lag12"),
        F.count(F.lit(1)).cast("double").alias("months_sold"),
        F.count(F.when(F.col("d") <= active_within, F.lit(1))).alias("_recent"),
    )
    return feats.filter(F.col("_recent") > 0).drop("_recent")


def product_demand_forecast(invoices: DataFrame, items: DataFrame, first_month: date, last_history_month: date,
                            epsilon: float = 1.35) -> DataFrame:
    """Next month's billed units per product, learned from the monthly history up to ``last_history_month``.

    A robust (Huber) linear model without intercept learns, over every (product, month) of the
    history, how a month's units follow from the lags and moving means before it; the Huber loss
    keeps a few mistyped or one-off months from steering the fit.  It is applied to the month after
    the history for the products sold in its last three months, and clipped at zero.
    """
    lo = first_month.year * 12 + first_month.month - 1
    hi = last_history_month.year * 12 + last_history_month.month - 1
    ensure_checkpoint_dir(invoices.sparkSession)
    # One row per product and month, read many times while the model learns: the lines are joined once.
    monthly = monthly_product_units(invoices, items).filter(F.col("m").between(lo, hi)).checkpoint()
    feats = _lag_features(monthly)
    train = (
        feats.filter(F.col("t").between(lo + 3, hi))
        .join(monthly.select("product_id", F.col("m").alias("t"), F.col("units").alias("label")), ["product_id", "t"], "left")
        .na.fill({"label": 0.0})
    )
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    model = LinearRegression(labelCol="label", featuresCol="features", loss="huber", epsilon=epsilon,
                             fitIntercept=False).fit(assembler.transform(train))
    target = assembler.transform(feats.filter(F.col("t") == hi + 1))
    return model.transform(target).select(
        "product_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast")
    )
