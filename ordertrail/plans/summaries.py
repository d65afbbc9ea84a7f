"""Monthly summaries of the stored fact, from which the dashboard is added up.

Counts and sums per purchase month and state, route, seller, hour, status or
freight band can be merged, so months that did not change need not be read
again. Each month's summary notes which files of the fact it was taken from.
If a refresh, a backfill or a stream has since replaced or added files, the
month counts as outdated: ``update_summaries`` takes it anew, and readers
summarise it on the fly until then. Reports are therefore never behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail import schemas
from ordertrail.functions import delay_rate_aggs, delay_rate_pct
from ordertrail.operators import reports
from ordertrail.plans.dashboard import ORDER_COLUMNS, long_form
from ordertrail.sources import warehouse
from ordertrail.sources.warehouse import Snapshot

SUMMARY = "monthly_summary"
BAND = Decimal("10.00")
SPANS = ["lead_time_days", "sla_breach_days", "seller_processing_days", "carrier_transit_days"]


def _summarise(rows: DataFrame, items: dict[str, Column]) -> DataFrame:
    """Counts and sums per month and item of each dimension. The explode
    happens before a map-side aggregate, so the shuffle carries groups only."""
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), item.cast("string").alias("item")) for name, item in items.items()])
    measured = ["is_delayed", "freight_value", *SPANS]
    positive = F.when(F.col("seller_processing_days") > 0, F.col("seller_processing_days"))
    return rows.select("purchase_month", *measured, F.inline(pairs)).groupBy("purchase_month", "dimension", "item").agg(
        *delay_rate_aggs(),
        *[f(c).alias(f"{c}_{name}") for c in ("freight_value", *SPANS) for f, name in ((F.count, "n"), (F.sum, "sum"))],
        F.count(positive).alias("positive_n"),
        F.sum(positive).alias("positive_sum"),
    )


def summarise(fact: DataFrame) -> DataFrame:
    """Summary rows of the fact: measures per order by month, hour, customer
    state and status, and per fact row by seller, seller state, route and band."""
    orders = fact.select(*ORDER_COLUMNS).dropDuplicates(["order_id"]).withColumn("freight_value", F.lit(None).cast(schemas.MONEY))
    per_order = _summarise(orders, {"month": F.col("purchase_month"), "hour": F.col("purchase_hour"), "customer_state": F.col("customer_state"), "status": F.col("order_status")})
    per_row = _summarise(fact, {"seller": F.col("seller_id"), "seller_state": F.col("seller_state"), "route": F.col("route")})
    banded = fact.where("freight_value IS NOT NULL AND lead_time_days IS NOT NULL")
    return per_order.unionByName(per_row).unionByName(_summarise(banded, {"band": F.floor(F.col("freight_value") / F.lit(BAND)).cast("bigint")}))


def _sources(stored: Snapshot) -> dict[int, str]:
    """For each month of the fact, a digest of the folders that hold it."""
    fact = warehouse.table(stored.spark, stored.root, warehouse.FACT)
    folders = fact.partition_folders("purchase_month", stored.state)
    return {month: hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest() for month, found in folders.items()}


def _current_months(stored: Snapshot, sources: dict[int, str]) -> list[int]:
    """Months whose stored summary was taken from the fact as it is now."""
    summary = stored.read(SUMMARY)
    if summary is None:
        return []
    taken = summary.select("purchase_month", "source").distinct().collect()
    return [r.purchase_month for r in taken if sources.get(r.purchase_month) == r.source]


def update_summaries(spark: SparkSession, root: str) -> list[int]:
    """Summarise the months of the stored fact that changed since the last
    call, reading no other month. Returns these months."""
    stored = Snapshot(spark, root)
    sources = _sources(stored)
    current = _current_months(stored, sources)
    outdated = sorted(set(sources) - set(current))
    if not outdated:
        return []
    table = warehouse.table(spark, root, SUMMARY)
    kept = [f for month, folders in table.partition_folders("purchase_month", stored.state).items() if month in current for f in folders]
    source = F.coalesce(*[F.when(F.col("purchase_month") == m, F.lit(sources[m])) for m in outdated])
    rows = summarise(stored.fact().where(F.col("purchase_month").isin(outdated))).withColumn("source", source)
    _, path = table.write_version(rows.repartition("purchase_month", "dimension"), partition_by=["purchase_month"], seen=stored.state)
    table.log.publish({SUMMARY: [*kept, path]}, stored.state, same_rows=True)  # derived rows are no new run
    return outdated


def monthly_summary(stored: Snapshot, months: Collection[int] | None = None) -> DataFrame:
    """Summary rows of all months, or of some. Stored ones where they are
    current; outdated months are summarised from the fact."""
    sources = {m: s for m, s in _sources(stored).items() if months is None or m in months}
    current = _current_months(stored, sources)
    outdated = [m for m in sources if m not in current]
    fresh = summarise(stored.fact().where(F.col("purchase_month").isin(outdated)))
    if not current:
        return fresh
    kept = stored.read(SUMMARY).where(F.col("purchase_month").isin(current)).select(*fresh.columns)
    return kept.unionByName(fresh) if outdated else kept


def _mean(column: str) -> Column:
    return F.try_divide(F.sum(f"{column}_sum").cast("double"), F.sum(f"{column}_n"))


def summary_reports(summary: DataFrame, sellers: DataFrame) -> dict[str, tuple[str | None, DataFrame]]:
    """Key column and rows of each dashboard report that needs no reviews,
    with the columns of the report of the same name over the fact."""
    counts = [F.sum(c).alias(c) for c in ("rows", "known", "late")]

    def per(dimension: str, key: str, *measures: Column) -> DataFrame:
        return summary.where(F.col("dimension") == dimension).groupBy(F.col("item").alias(key)).agg(*measures)

    def rates(dimension: str, key: str, *means: tuple[str, str]) -> DataFrame:
        found = per(dimension, key, *counts, *[_mean(c).alias(name) for c, name in means])
        return found.select(key, "rows", "known", "late", delay_rate_pct(), *[name for _, name in means])

    spans = (("lead_time_days", "avg_lead_time_days"), ("sla_breach_days", "avg_sla_breach_days"))
    whole = summary.where("dimension = 'month'").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("known", "late")])
    routes = rates("route", "route", ("freight_value", "avg_freight")).where("delay_rate_pct IS NOT NULL")
    slow = per("seller", "seller_id", F.sum("positive_n").alias("order_volume"), _mean("positive").alias("avg_processing_time")).where("order_volume > 50")
    failed = F.inline(F.array(*[F.struct(F.lit(s).alias("order_status"), F.col(s).alias("orders")) for s in ("canceled", "unavailable")]))
    statuses = summary.where("dimension = 'status'").agg(
        F.sum("rows").alias("every"), *[F.coalesce(F.sum(F.when(F.col("item") == s, F.col("rows"))), F.lit(0)).alias(s) for s in ("canceled", "unavailable")])
    return {
        "delay_rate": (None, whole.select("rows", "known", "late", delay_rate_pct())),
        "delay_trend_monthly": ("purchase_month", rates("month", "purchase_month")),
        "delay_by_purchase_hour": ("purchase_hour", rates("hour", "purchase_hour")),
        "phase_breakdown_monthly": ("purchase_month", per(
            "month", "purchase_month", F.sum("seller_processing_days_n").alias("seller_rows"), _mean("seller_processing_days").alias("avg_seller_processing_days"),
            F.sum("carrier_transit_days_n").alias("carrier_rows"), _mean("carrier_transit_days").alias("avg_carrier_transit_days"))),
        "customer_state_performance": ("customer_state", rates("customer_state", "customer_state", *spans)),
        "seller_state_performance": ("seller_state", rates("seller_state", "seller_state", *spans)),
        "worst_routes": ("route", routes.orderBy(F.desc("delay_rate_pct"), F.desc("rows"), "route").limit(15)),
        "top_bottleneck_sellers": ("seller_id", slow.join(sellers.select("seller_id").distinct(), "seller_id", "left_semi").orderBy(F.desc("avg_processing_time"), "seller_id").limit(10)),
        "freight_band_lead_time": ("band", per(
            "band", "band", (F.first("item").cast("bigint") * F.lit(BAND)).alias("band_start"), F.sum("rows").alias("rows"),
            _mean("lead_time_days").alias("avg_lead_time_days"), _mean("freight_value").alias("avg_freight"))),
        "failed_orders": ("order_status", statuses.select("every", failed).select(
            "order_status", "orders", F.try_divide(F.col("orders") * F.lit(100.0), F.col("every")).alias("share_pct"))),
    }


def dashboard_from_summaries(spark: SparkSession, root: str, months: Collection[int] | None = None) -> DataFrame:
    """The rows of ``dashboard.dashboard_reports``, added up from the monthly
    summaries. Only the report on review scores reads the fact, because a new
    review may belong to an order of any month."""
    stored = Snapshot(spark, root)
    found = summary_reports(monthly_summary(stored, months), stored.read("dim_sellers"))
    fact = stored.fact() if months is None else stored.fact().where(F.col("purchase_month").isin([*months]))
    orders = fact.select("order_id", "is_delayed").dropDuplicates(["order_id"])
    return long_form(found | {"review_score_by_delay": ("delivery_status", reports.review_score_by_delay(orders, stored.read("dim_reviews")))})
