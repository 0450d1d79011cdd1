"""Plans stay JVM-side, push filters and column lists into the scan, and never pair all rows."""

import os

import pytest

from ledgerlens.plans import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


# Learned reports fit models while they are built; their plans are checked through their parts.
LEARNED = {"customer_segments_kmeans", "product_recommendations", "churn_risk_model", "product_demand_forecast",
           "frequent_product_sets", "association_rules"}
RUNNERS = sorted(
    name for name, fn in vars(reports).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == reports.__name__
    and name not in LEARNED
)


@pytest.mark.parametrize("name", RUNNERS)
def test_no_python_or_cartesian_operators(spark, data_dir, name):
    text = plan(getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} uses {bad}"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = reports.month_kpis(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(branch_id), IsNotNull(issued_at), EqualTo(branch_id,0)" in text
    assert "ReadSchema: struct<branch_id:int,customer_id:bigint,issued_at:timestamp_ntz,status:string," \
           "total:decimal(18,4)>" in text
