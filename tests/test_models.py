"""Learned reports judged on held-out data, against simple baselines computed independently."""

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

import evaluation as ev
from ledgerlens.plans import reports
from oracle import duck

pytestmark = pytest.mark.filterwarnings("ignore")


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_segments_are_a_fixed_point_using_all_five(spark, source):
    pdf = reports.customer_segments_kmeans(spark, source).toPandas()
    assert sorted(pdf["segment"].unique()) == [0, 1, 2, 3, 4]
    assert ev.kmeans_fixed_point_gap(pdf) <= 1e-6
    assert abs(pdf["x1"].mean()) < 1e-9 and abs(pdf["x1"].std(ddof=0) - 1) < 1e-9


def test_churn_model_beats_recency_on_the_holdout(spark, source):
    pdf = reports.churn_risk_model(spark, source).toPandas()
    assert (pdf["customer_id"] % 5 == 0).all()
    assert pdf["churn_probability"].between(0, 1).all()
    base = ev.recency_baseline(duck(source)).merge(pdf, on="customer_id")
    model_auc = ev.auc(pdf["churned"], pdf["churn_probability"])
    assert model_auc >= 0.70
    assert model_auc >= ev.auc(base["churned"], base["days_since"]) - 0.01


def test_churn_model_scores_in_a_session_that_observed_a_query(spark, source):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    assert reports.churn_risk_model(spark, source).count() > 0
    assert reports.churn_risk_model(spark, source).agg(F.max("churn_probability")).first()[0] <= 1


def test_churn_scores_come_from_customer_rows_computed_once(spark, source):
    assert reports.churn_risk_model(spark, source).inputFiles() == []


def test_recommendations_hit_at_least_as_often_as_popularity(spark, source):
    pdf = reports.product_recommendations(spark, source).toPandas()
    assert (pdf.groupby("customer_id")["product_id"].nunique() == 10).all()
    assert sorted(pdf["rank"].unique()) == list(range(1, 11))
    model, baseline = ev.recommendation_hit_rates(duck(source), pdf)
    assert model >= baseline


def test_forecast_beats_last_month(spark, source):
    pdf = reports.product_demand_forecast(spark, source).toPandas()
    con = duck(source)
    assert set(pdf["product_id"]) == ev.forecast_population(con)
    assert (pdf["forecast"] >= 0).all()
    model, naive = ev.forecast_errors(con, pdf)
    assert model <= naive


def test_forecast_comes_from_monthly_units_computed_once(spark, source):
    assert reports.product_demand_forecast(spark, source).inputFiles() == []
