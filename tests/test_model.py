"""Delay model on the sf0.01 tables: ranking quality, masking and laws."""

import pytest
from pyspark.sql import functions as F

from ordertrail.plans import jobs
from ordertrail.operators.delay_model import delay_model_auc, fit_delay_model, open_order_scores, ranking_quality
from ordertrail.plans.jobs import fact_deliveries_build


def test_scores_rank_late_above_on_time_and_follow_masking(spark, sf001):
    fact = fact_deliveries_build(spark, sf001).checkpoint()
    model = fit_delay_model(fact)
    scored = model.score(fact)
    auc = delay_model_auc(scored).first()
    assert auc.auc > 0.6
    bad = scored.where(
        ((F.col("order_status") == "delivered") & ~F.col("predicted_delay_probability").between(0, 1))
        | ((F.col("order_status") != "delivered") & F.col("predicted_delay_probability").isNotNull())
    )
    assert bad.count() == 0
    per_features = scored.where(F.col("order_status") == "delivered").groupBy("seller_state", "customer_state", "purchase_hour").agg(
        F.countDistinct("predicted_delay_probability").alias("n")
    )
    assert per_features.where(F.col("n") > 1).count() == 0
    open_scores = open_order_scores(fact, model)
    unmasked = model.score(fact, mask_open=False).select("order_id", "seller_id", F.col("predicted_delay_probability").alias("p"))
    joined = open_scores.join(unmasked, ["order_id", "seller_id"])
    assert joined.count() == open_scores.count() > 0
    assert joined.where(F.col("p") != F.col("predicted_delay_probability")).count() == 0


def test_state_coding_orders_by_count_then_name(spark, sf001):
    fact = fact_deliveries_build(spark, sf001)
    model = fit_delay_model(fact)
    rows = [r for r in model.coding.collect() if r.feature == "seller_state"]
    ordered = sorted(rows, key=lambda r: (-r.fact_rows, r.state))
    assert [r.code for r in ordered] == list(range(len(rows)))


def test_saved_model_scores_the_same(spark, sf001, scratch):
    from ordertrail.operators.delay_model import DelayModel

    fact = fact_deliveries_build(spark, sf001).checkpoint()
    model = fit_delay_model(fact)
    model.save(f"{scratch}/m")
    again = DelayModel.load(spark, f"{scratch}/m")
    a = model.score(fact).select("order_id", "seller_id", F.col("predicted_delay_probability").alias("a"))
    b = again.score(fact).select("order_id", "seller_id", F.col("predicted_delay_probability").alias("b"))
    assert a.join(b, ["order_id", "seller_id"]).where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_ranking_quality_counts_every_pair(spark):
    rows = [(1, 0.2, 0), (1, 0.4, 1), (1, 0.4, 0), (1, 0.9, 1), (1, 0.1, 1), (2, 0.5, 1)]
    got = {r.purchase_month: r for r in ranking_quality(spark.createDataFrame(rows, "purchase_month int, predicted_delay_probability double, is_delayed int"), "purchase_month").collect()}
    late, on_time = ([p for m, p, d in rows if m == 1 and d == k] for k in (1, 0))
    assert got[1].auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in late for b in on_time) / 6)
    assert (got[1].rows, got[1].late_rows, got[1].mean_probability) == (5, 3, pytest.approx(0.4)) and got[2].auc is None


def test_holdout_months_are_foreseen(spark, sf001):
    rows = jobs.delay_model_holdout(spark, sf001).collect()
    assert sorted(r.purchase_month for r in rows) == [202310, 202311, 202312] and len({r.training_rows for r in rows}) == 1
    assert all(r.auc > 0.55 for r in rows if r.rows >= 1000)
    assert all(0 <= r.mean_probability <= 1 for r in rows)
