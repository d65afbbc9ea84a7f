"""Results that must not depend on partitioning, and the odd tables."""

import os

import pytest

from ordertrail.operators import fact
from ordertrail.plans import jobs
from tests import oracle


@pytest.mark.parametrize("name", ["lifecycle_sample", "seller_bottlenecks", "approval_to_delivery_density", "review_box_stats"])
def test_result_does_not_depend_on_partition_count(spark, sf001, name):
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results.append(oracle.spark_rows(getattr(jobs, name)(spark, sf001)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    oracle.assert_same(results[0], results[1], ordered=name == "seller_bottlenecks", rel=1e-9)
