"""Dashboard reports over the order timeline (order grain) or the delivery
fact (one row per order and seller).

Every report is one aggregate whose measures are algebraic (counts, sums,
means), so Spark combines them map-side and a hot group (a big seller, the
largest state) is reduced in each task before the shuffle. Reports that also
need reviews pre-aggregate reviews per order before joining.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail import schemas
from ordertrail.functions import delay_rate_aggs, delay_rate_pct, delivery_status_label
from ordertrail.operators.fact import FACT_CTES
from ordertrail.operators.filters import filter_positive, require_not_null
from ordertrail.operators.timeline import ORDER_TIMELINE_CTES, sql_wall_time


def exact_mean(money: str) -> Column:
    """Mean of a decimal column as a double: exact decimal sum, one division."""
    return F.sum(money).cast("double") / F.count(money)


def _rate(df: DataFrame, *keys: str) -> DataFrame:
    grouped = df.groupBy(*keys) if keys else df
    return grouped.agg(*delay_rate_aggs()).select(*keys, "rows", "known", "late", delay_rate_pct())


def delay_rate(timeline: DataFrame) -> DataFrame:
    """Orders, orders with known lateness, late orders and the delay rate."""
    return _rate(timeline)


def delay_trend_monthly(timeline: DataFrame) -> DataFrame:
    return _rate(timeline, "purchase_month")


def delay_by_purchase_hour(timeline: DataFrame) -> DataFrame:
    return _rate(timeline, "purchase_hour")


def route_monthly_delay(fact: DataFrame) -> DataFrame:
    return _rate(fact, "route", "purchase_month")


def seller_delay_trend_monthly(fact: DataFrame) -> DataFrame:
    """Delay rate per seller and purchase month (fact grain), to follow a
    slow seller's recovery."""
    return _rate(fact, "seller_id", "purchase_month")


def review_answer_lag(timeline: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    """Per review score and delivery status: answered reviews and the mean,
    minimum and maximum days from the survey being sent to its answer.
    Reviews without a score, an answer or a known lateness are left out."""
    lag = F.timestamp_diff("SECOND", F.col("review_creation_date"), F.col("review_answer_timestamp")) / F.lit(86400)
    answered = dim_reviews.where(F.col("review_score").isNotNull() & F.col("review_answer_timestamp").isNotNull() & F.col("review_creation_date").isNotNull())
    joined = answered.select("order_id", "review_score", lag.alias("lag_days")).join(
        timeline.where(F.col("is_delayed").isNotNull()).select("order_id", "is_delayed"), "order_id"
    )
    return joined.groupBy("review_score", delivery_status_label("is_delayed").alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("lag_days").alias("avg_answer_days"),
        F.min("lag_days").alias("min_answer_days"),
        F.max("lag_days").alias("max_answer_days"),
    )


def state_delay_rollup(fact: DataFrame) -> DataFrame:
    """Delay rate per (origin, destination), per origin (customer_state NULL)
    and overall (both NULL). States are never NULL in the fact, so NULL marks
    a subtotal."""
    return fact.rollup("seller_state", "customer_state").agg(*delay_rate_aggs()).select(
        "seller_state", "customer_state", "rows", "known", "late", delay_rate_pct()
    )


def failed_orders(timeline: DataFrame, statuses: tuple[str, ...] = ("canceled", "unavailable")) -> DataFrame:
    """Orders ending in each failure status and their share of all orders,
    from one pass over the orders."""
    counts = timeline.agg(
        F.count(F.lit(1)).alias("all_orders"),
        *[F.count_if(F.col("order_status") == s).alias(f"n{i}") for i, s in enumerate(statuses)],
    )
    per_status = F.explode(
        F.array(*[F.struct(F.lit(s).alias("order_status"), F.col(f"n{i}").alias("orders")) for i, s in enumerate(statuses)])
    ).alias("s")
    return counts.select("all_orders", per_status).select(
        "s.order_status", "s.orders", F.try_divide(F.col("s.orders") * F.lit(100.0), F.nullif(F.col("all_orders"), F.lit(0))).alias("share_pct")
    )


def phase_breakdown_monthly(timeline: DataFrame) -> DataFrame:
    """Mean seller and carrier days per purchase month, each skipping only its
    own NULLs."""
    return timeline.groupBy("purchase_month").agg(
        F.count("seller_processing_days").alias("seller_rows"),
        F.avg("seller_processing_days").alias("avg_seller_processing_days"),
        F.count("carrier_transit_days").alias("carrier_rows"),
        F.avg("carrier_transit_days").alias("avg_carrier_transit_days"),
    )


def _state_performance(df: DataFrame, state: str) -> DataFrame:
    return df.groupBy(state).agg(
        *delay_rate_aggs(), F.avg("lead_time_days").alias("avg_lead_time_days"), F.avg("sla_breach_days").alias("avg_sla_breach_days")
    ).select(state, "rows", "known", "late", delay_rate_pct(), "avg_lead_time_days", "avg_sla_breach_days")


def customer_state_performance(timeline: DataFrame) -> DataFrame:
    """Volume, delay rate, mean lead time and breach per destination (orders)."""
    return _state_performance(timeline, "customer_state")


def seller_state_performance(fact: DataFrame) -> DataFrame:
    """The same per origin state, at fact grain."""
    return _state_performance(fact, "seller_state")


def worst_routes(fact: DataFrame, k: int = 15, min_orders: int = 1) -> DataFrame:
    """The k routes with the highest delay rate; ties by volume, then route.
    The sort + limit plans as a top-k (TakeOrderedAndProject), not a full sort."""
    per_route = fact.groupBy("route").agg(*delay_rate_aggs(), exact_mean("freight_value").alias("avg_freight"))
    ranked = per_route.select("route", "rows", "known", "late", delay_rate_pct(), "avg_freight").where(
        (F.col("rows") >= min_orders) & F.col("delay_rate_pct").isNotNull()
    )
    return ranked.orderBy(F.desc("delay_rate_pct"), F.desc("rows"), F.asc("route")).limit(k)


def category_delay_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("primary_category").agg(
        *delay_rate_aggs(),
        F.avg("seller_processing_days").alias("avg_seller_processing_days"),
        F.coalesce(F.sum("freight_value"), F.lit(Decimal("0.00"))).cast(schemas.MONEY_SUM).alias("total_freight"),
    ).select("primary_category", "rows", "known", "late", delay_rate_pct(), "avg_seller_processing_days", "total_freight")


def reviews_per_order(dim_reviews: DataFrame) -> DataFrame:
    """order_id -> number and sum of scored reviews (one row per order)."""
    return (
        dim_reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score_sum"))
    )


def seller_scorecard(fact: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    """One row per seller (UNKNOWN_SELLER included): volume, lateness, time
    split, freight, and the count and mean score of its orders' reviews.

    Reviews are rolled up per order and left-joined once, so each fact row
    gains at most one row and a single aggregate per seller covers everything.
    A seller's orders are distinct in the fact, so no review counts twice."""
    with_reviews = fact.join(reviews_per_order(dim_reviews), "order_id", "left")
    per_seller = with_reviews.groupBy("seller_id").agg(
        *delay_rate_aggs(),
        F.avg("seller_processing_days").alias("avg_seller_processing_days"),
        F.avg("carrier_transit_days").alias("avg_carrier_transit_days"),
        F.coalesce(F.sum("freight_value"), F.lit(Decimal("0.00"))).cast(schemas.MONEY_SUM).alias("total_freight"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        F.sum("score_sum").alias("score_sum"),
    )
    return per_seller.select(
        "seller_id", "rows", "known", "late", delay_rate_pct(),
        "avg_seller_processing_days", "avg_carrier_transit_days", "total_freight", "reviews",
        F.try_divide(F.col("score_sum").cast("double"), F.col("reviews")).alias("avg_review_score"),
    )


def freight_lead_time_pairs(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("freight_value").isNotNull() & F.col("lead_time_days").isNotNull()).select(
        "order_id", "seller_id", "freight_value", "lead_time_days"
    )


def freight_band_lead_time(fact: DataFrame, band: Decimal = Decimal("10.00")) -> DataFrame:
    """Mean lead time and freight per freight band of width ``band``; band
    numbers are exact because freight stays decimal."""
    width = F.lit(band).cast(schemas.MONEY)
    pairs = freight_lead_time_pairs(fact).withColumn("band", F.floor(F.col("freight_value") / width).cast("bigint"))
    return pairs.groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lead_time_days").alias("avg_lead_time_days"),
        exact_mean("freight_value").alias("avg_freight"),
    ).select("band", (F.col("band") * width).cast(schemas.MONEY).alias("band_start"), "rows", "avg_lead_time_days", "avg_freight")


def review_delay_pairs(fact: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    """Each fact row with known lateness times each scored review of its order."""
    reviews = dim_reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_id", "review_score")
    return fact.where(F.col("is_delayed").isNotNull()).select("order_id", "seller_id", "is_delayed").join(reviews, "order_id").select(
        "order_id", "seller_id", "review_id", "is_delayed", delivery_status_label("is_delayed").alias("delivery_status"), "review_score"
    )


def review_score_by_delay(timeline: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    """Review count, reviewed orders and mean score, late against on time.
    Reviews are summed per order first, so the join carries one row per order."""
    joined = timeline.where(F.col("is_delayed").isNotNull()).select("order_id", "is_delayed").join(reviews_per_order(dim_reviews), "order_id")
    return joined.groupBy(delivery_status_label("is_delayed").alias("delivery_status")).agg(
        F.sum("reviews").alias("reviews"), F.count(F.lit(1)).alias("orders"), (F.sum("score_sum") / F.sum("reviews")).alias("mean_score")
    )


def seller_bottlenecks(fact: DataFrame, sellers: DataFrame, min_orders: int = 50, k: int = 100) -> DataFrame:
    """Slowest sellers by mean days from approval to carrier hand-over.

    Counts only positive spans, keeps sellers with more than ``min_orders`` of
    them that exist in the sellers table, and returns the ``k`` slowest (ties by
    seller_id). The per-seller aggregate runs first, so the membership check
    joins one row per seller rather than one per fact row."""
    per_seller = (
        filter_positive(fact, "seller_processing_days")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("order_volume"), F.avg("seller_processing_days").alias("avg_processing_time"))
        .where(F.col("order_volume") > min_orders)
    )
    known = require_not_null(sellers, ["seller_id"]).select("seller_id").distinct()
    return per_seller.join(known, "seller_id", "left_semi").orderBy(F.desc("avg_processing_time"), F.asc("seller_id")).limit(k)


def worst_seller(fact: DataFrame, sellers: DataFrame, min_orders: int = 50) -> DataFrame:
    """The single slowest qualifying seller (the first row of the bottleneck list)."""
    return seller_bottlenecks(fact, sellers, min_orders, k=1)


def seller_shipping_limit_breaches(timeline: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: item lines whose order reached the carrier after the line's
    shipping limit. Only lines of loaded orders with both times known count;
    repeated copies of a line count once. ``avg_hours_late`` is the mean delay of the
    late lines. Lines meet orders once (one row per order on that side), and the
    per-seller counts are combined map-side, so a hot seller is pre-reduced."""
    handed = timeline.select("order_id", "order_delivered_carrier_date")
    lines = items.select("order_id", "order_item_id", "seller_id", "shipping_limit_date").join(handed, "order_id").where(
        F.col("shipping_limit_date").isNotNull() & F.col("order_delivered_carrier_date").isNotNull()
    ).dropDuplicates(["order_id", "order_item_id"])
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    hours = F.timestamp_diff("SECOND", F.col("shipping_limit_date"), F.col("order_delivered_carrier_date")) / F.lit(3600)
    per_seller = lines.groupBy(F.coalesce("seller_id", F.lit("UNKNOWN_SELLER")).alias("seller_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"), F.avg(F.when(late, hours)).alias("avg_hours_late")
    )
    return per_seller.select(
        "seller_id", "lines", "late_lines", F.try_divide(F.col("late_lines") * F.lit(100.0), F.col("lines")).alias("breach_rate_pct"), "avg_hours_late"
    )


# DuckDB twins, over views named after the raw tables.
def _rate_sql(source: str, keys: str = "") -> str:
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""SELECT {sel}count(*) AS rows, count(is_delayed) AS known, count(*) FILTER (WHERE is_delayed = 1) AS late,
  100.0 * count(*) FILTER (WHERE is_delayed = 1) / nullif(count(is_delayed), 0) AS delay_rate_pct
FROM {source} {group}"""


DELAY_RATE_SQL = ORDER_TIMELINE_CTES + "\n" + _rate_sql("order_timeline")
DELAY_TREND_MONTHLY_SQL = ORDER_TIMELINE_CTES + "\n" + _rate_sql("order_timeline", "purchase_month")
DELAY_BY_PURCHASE_HOUR_SQL = ORDER_TIMELINE_CTES + "\n" + _rate_sql("order_timeline", "purchase_hour")
ROUTE_MONTHLY_DELAY_SQL = FACT_CTES + "\n" + _rate_sql("fact_deliveries", "route, purchase_month")
STATE_DELAY_ROLLUP_SQL = FACT_CTES + """
SELECT seller_state, customer_state, count(*) AS rows, count(is_delayed) AS known, count(*) FILTER (WHERE is_delayed = 1) AS late,
  100.0 * count(*) FILTER (WHERE is_delayed = 1) / nullif(count(is_delayed), 0) AS delay_rate_pct
FROM fact_deliveries GROUP BY ROLLUP (seller_state, customer_state)"""

FAILED_ORDERS_SQL = ORDER_TIMELINE_CTES + """
SELECT s.order_status, (SELECT count(*) FROM order_timeline WHERE order_status = s.order_status) AS orders,
  100.0 * (SELECT count(*) FROM order_timeline WHERE order_status = s.order_status) / nullif((SELECT count(*) FROM order_timeline), 0) AS share_pct
FROM (VALUES ('canceled'), ('unavailable')) s(order_status)"""

PHASE_BREAKDOWN_MONTHLY_SQL = ORDER_TIMELINE_CTES + """
SELECT purchase_month, count(seller_processing_days) AS seller_rows, avg(seller_processing_days) AS avg_seller_processing_days,
  count(carrier_transit_days) AS carrier_rows, avg(carrier_transit_days) AS avg_carrier_transit_days
FROM order_timeline GROUP BY purchase_month"""


def _state_sql(source: str, state: str) -> str:
    return f"""SELECT {state}, count(*) AS rows, count(is_delayed) AS known, count(*) FILTER (WHERE is_delayed = 1) AS late,
  100.0 * count(*) FILTER (WHERE is_delayed = 1) / nullif(count(is_delayed), 0) AS delay_rate_pct,
  avg(lead_time_days) AS avg_lead_time_days, avg(sla_breach_days) AS avg_sla_breach_days
FROM {source} GROUP BY {state}"""


CUSTOMER_STATE_PERFORMANCE_SQL = ORDER_TIMELINE_CTES + "\n" + _state_sql("order_timeline", "customer_state")
SELLER_STATE_PERFORMANCE_SQL = FACT_CTES + "\n" + _state_sql("fact_deliveries", "seller_state")

WORST_ROUTES_SQL = FACT_CTES + """
SELECT route, count(*) AS rows, count(is_delayed) AS known, count(*) FILTER (WHERE is_delayed = 1) AS late,
  100.0 * count(*) FILTER (WHERE is_delayed = 1) / nullif(count(is_delayed), 0) AS delay_rate_pct, CAST(avg(freight_value) AS DOUBLE) AS avg_freight
FROM fact_deliveries GROUP BY route
HAVING count(*) >= 1 AND count(is_delayed) > 0
ORDER BY delay_rate_pct DESC, rows DESC, route ASC LIMIT 15"""

CATEGORY_DELAY_PERFORMANCE_SQL = FACT_CTES + """
SELECT primary_category, count(*) AS rows, count(is_delayed) AS known, count(*) FILTER (WHERE is_delayed = 1) AS late,
  100.0 * count(*) FILTER (WHERE is_delayed = 1) / nullif(count(is_delayed), 0) AS delay_rate_pct,
  avg(seller_processing_days) AS avg_seller_processing_days,
  CAST(coalesce(sum(freight_value), 0) AS DECIMAL(28,2)) AS total_freight
FROM fact_deliveries GROUP BY primary_category"""

DIM_REVIEWS_CTE = """,
dim_reviews AS (
  SELECT DISTINCT review_id, order_id,
    TRY_CAST(trunc(TRY_CAST(trim(review_score) AS DECIMAL(38,10))) AS INTEGER) AS review_score
  FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
)"""

SELLER_SCORECARD_SQL = FACT_CTES + DIM_REVIEWS_CTE + """
SELECT f.seller_id, f.rows, f.known, f.late, f.delay_rate_pct, f.avg_seller_processing_days, f.avg_carrier_transit_days,
  f.total_freight, coalesce(r.reviews, 0) AS reviews, r.avg_review_score
FROM (
  SELECT seller_id, count(*) AS rows, count(is_delayed) AS known, count(*) FILTER (WHERE is_delayed = 1) AS late,
    100.0 * count(*) FILTER (WHERE is_delayed = 1) / nullif(count(is_delayed), 0) AS delay_rate_pct,
    avg(seller_processing_days) AS avg_seller_processing_days, avg(carrier_transit_days) AS avg_carrier_transit_days,
    CAST(coalesce(sum(freight_value), 0) AS DECIMAL(28,2)) AS total_freight
  FROM fact_deliveries GROUP BY seller_id
) f LEFT JOIN (
  SELECT fd.seller_id, count(*) AS reviews, avg(d.review_score) AS avg_review_score
  FROM fact_deliveries fd JOIN dim_reviews d ON fd.order_id = d.order_id
  WHERE d.review_score IS NOT NULL GROUP BY fd.seller_id
) r ON f.seller_id = r.seller_id"""

FREIGHT_LEAD_TIME_PAIRS_SQL = FACT_CTES + """
SELECT order_id, seller_id, freight_value, lead_time_days FROM fact_deliveries
WHERE freight_value IS NOT NULL AND lead_time_days IS NOT NULL"""

FREIGHT_BAND_LEAD_TIME_SQL = FACT_CTES + """
SELECT CAST(floor(freight_value / 10.00) AS BIGINT) AS band, CAST(floor(freight_value / 10.00) * 10.00 AS DECIMAL(18,2)) AS band_start,
  count(*) AS rows, avg(lead_time_days) AS avg_lead_time_days, CAST(avg(freight_value) AS DOUBLE) AS avg_freight
FROM fact_deliveries WHERE freight_value IS NOT NULL AND lead_time_days IS NOT NULL
GROUP BY 1, 2"""

REVIEW_DELAY_PAIRS_SQL = FACT_CTES + DIM_REVIEWS_CTE + """
SELECT f.order_id, f.seller_id, d.review_id, f.is_delayed,
  CASE f.is_delayed WHEN 0 THEN 'On Time' WHEN 1 THEN 'Delayed' END AS delivery_status, d.review_score
FROM fact_deliveries f JOIN dim_reviews d ON f.order_id = d.order_id
WHERE f.is_delayed IS NOT NULL AND d.review_score IS NOT NULL"""

REVIEW_SCORE_BY_DELAY_SQL = ORDER_TIMELINE_CTES + DIM_REVIEWS_CTE + """
SELECT CASE t.is_delayed WHEN 0 THEN 'On Time' WHEN 1 THEN 'Delayed' END AS delivery_status,
  count(*) AS reviews, count(DISTINCT t.order_id) AS orders, avg(d.review_score) AS mean_score
FROM order_timeline t JOIN dim_reviews d ON t.order_id = d.order_id
WHERE t.is_delayed IS NOT NULL AND d.review_score IS NOT NULL GROUP BY 1"""


def _bottleneck_sql(k: int) -> str:
    return FACT_CTES + f"""
SELECT f.seller_id, count(*) AS order_volume, avg(f.seller_processing_days) AS avg_processing_time
FROM fact_deliveries f
WHERE f.seller_processing_days > 0 AND f.seller_id IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
GROUP BY f.seller_id HAVING count(*) > 50
ORDER BY avg_processing_time DESC, seller_id ASC LIMIT {k}"""


SELLER_BOTTLENECKS_SQL = _bottleneck_sql(100)
TOP_BOTTLENECK_SELLERS_SQL = _bottleneck_sql(10)


SELLER_SHIPPING_LIMIT_BREACHES_SQL = ORDER_TIMELINE_CTES + f""",
lines AS (
  SELECT coalesce(i.seller_id, 'UNKNOWN_SELLER') AS seller_id, {sql_wall_time('i.shipping_limit_date')} AS limit_ts,
    t.order_delivered_carrier_date AS carrier_ts
  FROM (SELECT DISTINCT order_id, order_item_id, seller_id, shipping_limit_date FROM order_items) i JOIN order_timeline t ON i.order_id = t.order_id
)
SELECT seller_id, count(*) AS lines, count(*) FILTER (WHERE carrier_ts > limit_ts) AS late_lines,
  100.0 * count(*) FILTER (WHERE carrier_ts > limit_ts) / count(*) AS breach_rate_pct,
  avg(datediff('second', limit_ts, carrier_ts) / 3600.0) FILTER (WHERE carrier_ts > limit_ts) AS avg_hours_late
FROM lines WHERE limit_ts IS NOT NULL AND carrier_ts IS NOT NULL GROUP BY seller_id"""

SELLER_DELAY_TREND_MONTHLY_SQL = FACT_CTES + "\n" + _rate_sql("fact_deliveries", "seller_id, purchase_month")

REVIEW_ANSWER_LAG_SQL = ORDER_TIMELINE_CTES + f""",
dim_reviews AS (
  SELECT DISTINCT review_id, order_id,
    TRY_CAST(trunc(TRY_CAST(trim(review_score) AS DECIMAL(38,10))) AS INTEGER) AS review_score,
    {sql_wall_time('review_creation_date')} AS review_creation_date,
    {sql_wall_time('review_answer_timestamp')} AS review_answer_timestamp
  FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
),
lags AS (
  SELECT d.review_score, CASE t.is_delayed WHEN 0 THEN 'On Time' WHEN 1 THEN 'Delayed' END AS delivery_status,
    datediff('second', d.review_creation_date, d.review_answer_timestamp) / 86400.0 AS lag_days
  FROM dim_reviews d JOIN order_timeline t ON d.order_id = t.order_id
  WHERE d.review_score IS NOT NULL AND d.review_answer_timestamp IS NOT NULL AND d.review_creation_date IS NOT NULL
    AND t.is_delayed IS NOT NULL
)
SELECT review_score, delivery_status, count(*) AS reviews, avg(lag_days) AS avg_answer_days,
  min(lag_days) AS min_answer_days, max(lag_days) AS max_answer_days
FROM lags GROUP BY 1, 2"""
