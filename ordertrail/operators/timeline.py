"""The order timeline: one row per order with a valid purchase time.

Each order carries its five parsed milestones, the signed day spans between
them, lateness against the promise, purchase hour and month, and the
destination state taken from the newest load of its customer record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import days_between, is_delayed, purchase_month
from ordertrail.operators.joins import skew_safe_left_join

UNKNOWN = "UNKNOWN"
UNKNOWN_CUSTOMER = "UNKNOWN_CUSTOMER"

TIMELINE_COLUMNS = [
    "order_id", "customer_id", "order_status",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
    "lead_time_days", "seller_processing_days", "carrier_transit_days", "sla_breach_days",
    "is_delayed", "purchase_hour", "customer_state", "purchase_month",
]


def latest_by_key(df: DataFrame, key: str, columns: list[str], version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the given columns from the row with the greatest
    ``version``. ``max_by`` is a partial aggregate, so each map task first keeps
    its own newest row per key; a hot key never reaches the shuffle whole."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*columns), F.col(version)).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns])
    )


def customer_states(customers: DataFrame) -> DataFrame:
    """customer_id -> state on its newest customers row (may be NULL)."""
    return latest_by_key(customers, "customer_id", ["customer_state"])


def timeline_spans(orders: DataFrame) -> DataFrame:
    """Add the day spans, lateness, hour and month to typed orders."""
    return (
        orders.withColumn("lead_time_days", days_between("order_purchase_timestamp", "order_delivered_customer_date"))
        .withColumn("seller_processing_days", days_between("order_approved_at", "order_delivered_carrier_date"))
        .withColumn("carrier_transit_days", days_between("order_delivered_carrier_date", "order_delivered_customer_date"))
        .withColumn("sla_breach_days", days_between("order_estimated_delivery_date", "order_delivered_customer_date"))
        .withColumn("is_delayed", is_delayed("sla_breach_days"))
        .withColumn("purchase_hour", F.hour("order_purchase_timestamp"))
        .withColumn("purchase_month", purchase_month("order_purchase_timestamp"))
    )


def order_timeline(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed shop_orders + typed customers -> order timeline (order grain).

    Orders without a valid purchase time are dropped. A NULL customer becomes
    'UNKNOWN_CUSTOMER', a NULL status 'UNKNOWN', and a missing or NULL state
    'UNKNOWN'. Negative spans are kept."""
    return timeline_from_states(orders, customer_states(customers))


def order_spans(orders: DataFrame) -> DataFrame:
    """The order timeline without the destination state: the same rows and
    every other column. Reports that never look at the state use this and skip
    the customer join (the lookup is unique per customer, so the join cannot
    change the rows)."""
    valid = timeline_spans(orders.where(F.col("order_purchase_timestamp").isNotNull()))
    return valid.select(
        "order_id",
        F.coalesce("customer_id", F.lit(UNKNOWN_CUSTOMER)).alias("customer_id"),
        F.coalesce("order_status", F.lit(UNKNOWN)).alias("order_status"),
        *TIMELINE_COLUMNS[3:14],
        "purchase_month",
    )


def timeline_from_states(orders: DataFrame, states: DataFrame) -> DataFrame:
    """As ``order_timeline``, given the customer_id -> customer_state lookup.
    Any further lookup columns (e.g. customer_unique_id) are kept at the end."""
    valid = timeline_spans(orders.where(F.col("order_purchase_timestamp").isNotNull()))
    joined = skew_safe_left_join(valid, states, "customer_id", F.col("order_id"))
    extra = [c for c in states.columns if c not in ("customer_id", "customer_state")]
    return joined.select(
        "order_id",
        F.coalesce("customer_id", F.lit(UNKNOWN_CUSTOMER)).alias("customer_id"),
        F.coalesce("order_status", F.lit(UNKNOWN)).alias("order_status"),
        *TIMELINE_COLUMNS[3:14],
        F.coalesce("customer_state", F.lit(UNKNOWN)).alias("customer_state"),
        "purchase_month",
        *extra,
    )


def complete_delivered_orders(orders: DataFrame) -> DataFrame:
    """Typed shop_orders with status exactly 'delivered' and no NULL in any of
    the eight columns (junk times already read as NULL)."""
    from ordertrail.operators.filters import filter_status

    return filter_status(orders, "delivered").dropna(how="any")


# DuckDB twins of the steps above, over views named after the raw tables.
_TS = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def sql_wall_time(column: str) -> str:
    return _TS.format(c=column)


def sql_days(a: str, b: str) -> str:
    return f"(datediff('second', {a}, {b}) / 86400.0)"


TYPED_ORDERS_SQL = f"""
typed_orders AS (
  SELECT order_id, customer_id, order_status,
    {sql_wall_time('order_purchase_timestamp')} AS order_purchase_timestamp,
    {sql_wall_time('order_approved_at')} AS order_approved_at,
    {sql_wall_time('order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {sql_wall_time('order_delivered_customer_date')} AS order_delivered_customer_date,
    {sql_wall_time('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM shop_orders
)"""

ORDER_TIMELINE_CTES = f"""WITH {TYPED_ORDERS_SQL},
customer_latest AS (
  SELECT customer_id, arg_max_null(customer_state, loaded_at) AS customer_state
  FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id
),
spans AS (
  SELECT o.*,
    {sql_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS lead_time_days,
    {sql_days('order_approved_at', 'order_delivered_carrier_date')} AS seller_processing_days,
    {sql_days('order_delivered_carrier_date', 'order_delivered_customer_date')} AS carrier_transit_days,
    {sql_days('order_estimated_delivery_date', 'order_delivered_customer_date')} AS sla_breach_days
  FROM typed_orders o WHERE order_purchase_timestamp IS NOT NULL
),
order_timeline AS (
  SELECT s.order_id,
    coalesce(s.customer_id, 'UNKNOWN_CUSTOMER') AS customer_id,
    coalesce(s.order_status, 'UNKNOWN') AS order_status,
    s.order_purchase_timestamp, s.order_approved_at, s.order_delivered_carrier_date,
    s.order_delivered_customer_date, s.order_estimated_delivery_date,
    s.lead_time_days, s.seller_processing_days, s.carrier_transit_days, s.sla_breach_days,
    CAST(CASE WHEN s.sla_breach_days > 0 THEN 1 WHEN s.sla_breach_days <= 0 THEN 0 END AS INTEGER) AS is_delayed,
    CAST(hour(s.order_purchase_timestamp) AS INTEGER) AS purchase_hour,
    coalesce(c.customer_state, 'UNKNOWN') AS customer_state,
    CAST(year(s.order_purchase_timestamp) * 100 + month(s.order_purchase_timestamp) AS INTEGER) AS purchase_month
  FROM spans s LEFT JOIN customer_latest c ON s.customer_id = c.customer_id
)"""

ORDER_TIMELINE_SQL = ORDER_TIMELINE_CTES + "\nSELECT * FROM order_timeline"

COMPLETE_DELIVERED_CTES = f"""WITH {TYPED_ORDERS_SQL},
complete AS (
  SELECT * FROM typed_orders
  WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_id IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
)"""

LATE_ALERTS_SQL = ORDER_TIMELINE_CTES + """
SELECT order_id, customer_id, customer_state, order_estimated_delivery_date, order_delivered_customer_date, sla_breach_days
FROM order_timeline WHERE is_delayed = 1"""

DAILY_ORDER_WINDOWS_SQL = ORDER_TIMELINE_CTES + """
SELECT date_trunc('day', order_purchase_timestamp) AS window_start,
  date_trunc('day', order_purchase_timestamp) + INTERVAL 1 DAY AS window_end,
  count(*) AS orders, count(order_delivered_customer_date) AS delivered, count(*) FILTER (WHERE is_delayed = 1) AS late
FROM order_timeline GROUP BY 1, 2"""
