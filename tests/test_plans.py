"""Plan shape: no Python per row, pruned scans, top-k without a full sort."""

import pytest

from ordertrail.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["seller_bottlenecks", "fact_deliveries_build", "seller_scorecard", "review_box_stats", "approval_to_delivery_density"])
def test_no_python_udf(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = getattr(jobs, "delay_rate")(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "shipping_limit_date" not in plan and "review_comment_message" not in plan
    assert "customer_city" not in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    df = jobs.worst_routes(spark, sf001)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_prunes_partitions(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from ordertrail.plans.refresh import refresh
    from ordertrail.sources.raw import load_typed_tables

    stored = refresh(spark, load_typed_tables(spark, sf0001), scratch, score=False)
    plan = stored.where(F.col("purchase_month") == 202301)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan


@pytest.mark.parametrize("name", ["delay_rate", "delay_trend_monthly", "failed_orders", "review_score_by_delay", "lifecycle_events"])
def test_order_reports_skip_the_customer_join(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "customers.parquet" not in plan and "customer_state" not in plan


@pytest.mark.parametrize("name", ["seller_bottlenecks", "seller_scorecard", "freight_band_lead_time", "review_box_stats"])
def test_seller_reports_skip_the_lookups(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "products.parquet" not in plan and "customers.parquet" not in plan and "seller_state" not in plan


def test_day_spans_are_computed_after_the_last_join_of_the_fact(spark, sf0001):
    plan = jobs.fact_deliveries_build(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    after, before = plan.split("Join LeftOuter", 1)
    assert "AS lead_time_days" in after and "AS lead_time_days" not in before
