"""Reports over the stored warehouse instead of the raw extracts.

The hourly refresh already stores the fact partitioned by purchase month, so
dashboards read it back: a month range becomes a filter on the partition
column and prunes whole directories, and only the columns a report uses are
read. Each report is the same function the raw-table jobs use.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators import reports
from ordertrail.session import shared_dir
from ordertrail.sources import warehouse

FACT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "seller_state_performance": reports.seller_state_performance,
    "worst_routes": reports.worst_routes,
    "route_monthly_delay": reports.route_monthly_delay,
    "state_delay_rollup": reports.state_delay_rollup,
    "category_delay_performance": reports.category_delay_performance,
    "freight_lead_time_pairs": reports.freight_lead_time_pairs,
    "freight_band_lead_time": reports.freight_band_lead_time,
    "seller_delay_trend_monthly": reports.seller_delay_trend_monthly,
}


def stored_fact(spark: SparkSession, root: str, months: tuple[int, int] | None = None) -> DataFrame:
    """The current stored fact, optionally limited to purchase months
    ``first..last`` (YYYYMM, inclusive) by partition pruning."""
    return in_months(warehouse.Snapshot(spark, root).fact(), months)


def in_months(fact: DataFrame, months: tuple[int, int] | None) -> DataFrame:
    if months is not None:
        fact = fact.where(F.col("purchase_month").between(months[0], months[1]))
    return fact


def stored_report(spark: SparkSession, root: str, name: str, months: tuple[int, int] | None = None) -> DataFrame:
    return FACT_REPORTS[name](stored_fact(spark, root, months))


def stored_seller_bottlenecks(spark: SparkSession, root: str, k: int = 100, months: tuple[int, int] | None = None) -> DataFrame:
    stored = warehouse.Snapshot(spark, root)
    return reports.seller_bottlenecks(in_months(stored.fact(), months), stored.read("dim_sellers"), k=k)


ORDER_COLUMNS = ["order_id", "order_status", "customer_state", "purchase_month", "purchase_hour", "is_delayed", "lead_time_days", "seller_processing_days", "carrier_transit_days", "sla_breach_days"]


def dashboard_reports(spark: SparkSession, root: str, months: Collection[int] | None = None) -> DataFrame:
    """All reports of the operations dashboard in long form (report, item,
    measure, value), computed from the stored tables alone. With ``months``,
    as if the warehouse held only orders purchased in these (YYYYMM).

    All tables are read in one state, so a refresh that publishes meanwhile
    changes nothing."""
    return _all_reports(warehouse.Snapshot(spark, root), months)


def compare_periods(spark: SparkSession, root: str, current: Collection[int], previous: Collection[int]) -> DataFrame:
    """All dashboard reports for two sets of purchase months (YYYYMM), side by
    side: report, item, measure, value and previous_value. Both come from the
    same state of the warehouse. A value is NULL if its months lack the item."""
    stored = warehouse.Snapshot(spark, root)
    now = _all_reports(stored, current).withColumn("previous_value", F.lit(None).cast("double"))
    before = _all_reports(stored, previous).withColumnRenamed("value", "previous_value").withColumn("value", F.lit(None).cast("double"))
    return now.unionByName(before).groupBy("report", "item", "measure").agg(F.max("value").alias("value"), F.max("previous_value").alias("previous_value"))


def _all_reports(stored: warehouse.Snapshot, months: Collection[int] | None) -> DataFrame:
    """Orders with several sellers are first reduced to one row, which is
    stored once for all reports that count orders."""
    fact, sellers, reviews = stored.fact(), stored.read("dim_sellers"), stored.read("dim_reviews")
    if months is not None:
        fact = fact.where(F.col("purchase_month").isin([*months]))
    shared_dir(stored.spark)
    orders = fact.select(*ORDER_COLUMNS).dropDuplicates(["order_id"]).checkpoint()
    results = {
        "delay_rate": (None, reports.delay_rate(orders)),
        "delay_trend_monthly": ("purchase_month", reports.delay_trend_monthly(orders)),
        "review_score_by_delay": ("delivery_status", reports.review_score_by_delay(orders, reviews)),
        "phase_breakdown_monthly": ("purchase_month", reports.phase_breakdown_monthly(orders)),
        "customer_state_performance": ("customer_state", reports.customer_state_performance(orders)),
        "seller_state_performance": ("seller_state", reports.seller_state_performance(fact)),
        "worst_routes": ("route", reports.worst_routes(fact)),
        "delay_by_purchase_hour": ("purchase_hour", reports.delay_by_purchase_hour(orders)),
        "top_bottleneck_sellers": ("seller_id", reports.seller_bottlenecks(fact, sellers, k=10)),
        "freight_band_lead_time": ("band", reports.freight_band_lead_time(fact)),
        "failed_orders": ("order_status", reports.failed_orders(orders)),
    }
    return long_form(results)


def long_form(results: dict[str, tuple[str | None, DataFrame]]) -> DataFrame:
    """Reports, each with its key column, as rows of report, item, measure and value."""
    return reduce(DataFrame.unionByName, (_long_form(name, key, report) for name, (key, report) in results.items()))


def _long_form(name: str, key: str | None, report: DataFrame) -> DataFrame:
    item = F.col(key).cast("string") if key else F.lit("all")
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in report.columns if c != key])
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(measures))
