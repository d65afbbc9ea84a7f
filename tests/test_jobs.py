"""Whole jobs at sf0.01 checked against other jobs with the same meaning."""

from pyspark.sql import functions as F

from ordertrail import schemas
from ordertrail.plans import jobs
from tests import oracle


def test_warehouse_sql_reads_stored_tables(spark, sf001, scratch):
    """The default question, answered from a named warehouse, against plain counting."""
    jobs.hourly_refresh(spark, sf001, scratch)
    got = {r.customer_state: (r.deliveries, r.poorly_rated) for r in jobs.warehouse_sql(spark, sf001, root=scratch).collect()}
    worst = {}
    for r in jobs.dim_reviews_load(spark, sf001).collect():
        worst[r.order_id] = min(worst.get(r.order_id, 9), r.review_score if r.review_score is not None else 9)
    want = {}
    for r in jobs.fact_deliveries_build(spark, sf001).select("order_id", "customer_state").collect():
        if r.order_id in worst:
            n, bad = want.get(r.customer_state, (0, 0))
            want[r.customer_state] = (n + 1, bad + (worst[r.order_id] <= 2))
    assert got == want


def test_hourly_refresh_stores_the_fact_with_masked_scores(spark, sf001):
    stored = jobs.hourly_refresh(spark, sf001)
    assert stored.columns == schemas.FACT_COLUMNS + ["predicted_delay_probability"]
    oracle.assert_same(oracle.spark_rows(stored.drop("predicted_delay_probability")), oracle.spark_rows(jobs.fact_deliveries_build(spark, sf001)))
    p = F.col("predicted_delay_probability")
    delivered = F.col("order_status") == "delivered"
    assert stored.where((delivered & ~p.between(0, 1)) | (~delivered & p.isNotNull())).count() == 0
