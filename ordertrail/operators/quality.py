"""Checks that guard the load: the duplicate-id gate, the delivery-order
warning, the opt-in quarantine, freight conservation and row reconciliation.

The checks are aggregates; only ``enforce_gate`` and ``enforce_freight``
trigger an action, and each collects a single row."""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail import schemas
from ordertrail.functions import short_ids
from ordertrail.operators.fact import FACT_CTES, UNKNOWN_SELLER
from ordertrail.operators.timeline import TYPED_ORDERS_SQL

log = logging.getLogger(__name__)

DELIVERED_BEFORE_PURCHASE = "delivered_before_purchase"


class QualityGateError(RuntimeError):
    """The load must stop before anything is written."""


def temporal_violations(earlier: str, later: str) -> Column:
    """Aggregate: rows whose ``later`` time is strictly before ``earlier``;
    rows with either time NULL do not count."""
    return F.count_if(F.col(later) < F.col(earlier))


def distinct_keys(key: str) -> Column:
    """Aggregate: distinct values of ``key`` with NULL counted as one value
    (plain ``count_distinct`` skips NULL)."""
    return F.count_distinct(key) + F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))


def unique_key_excess(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows, distinct key combinations (NULL is a value) and the
    excess. Counted per key first, so it works for any number of key columns."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_keys")).select(
        "rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias("excess_rows")
    )


def quality_gate(orders: DataFrame) -> DataFrame:
    """Typed shop_orders -> one row: orders, distinct ids (NULL counts as one
    value), excess rows, deliveries strictly before purchase, and passed."""
    stats = short_ids(orders).agg(
        F.count(F.lit(1)).alias("orders"),
        distinct_keys("order_id").alias("distinct_order_ids"),
        temporal_violations("order_purchase_timestamp", "order_delivered_customer_date").alias("delivered_before_purchase"),
    )
    return stats.select(
        "orders",
        F.col("distinct_order_ids").cast("bigint").alias("distinct_order_ids"),
        (F.col("orders") - F.col("distinct_order_ids")).cast("bigint").alias("excess_rows"),
        "delivered_before_purchase",
        (F.col("orders") == F.col("distinct_order_ids")).alias("passed"),
    )


def enforce_gate(orders: DataFrame) -> dict:
    """Run the gate; raise on repeated ids, warn on deliveries before purchase."""
    row = quality_gate(orders).first().asDict()
    if not row["passed"]:
        raise QualityGateError(f"shop_orders has {row['excess_rows']} repeated order_id rows")
    if row["delivered_before_purchase"] > 0:
        log.warning("%d orders are delivered before their purchase time", row["delivered_before_purchase"])
    return row


def quarantine_flags(orders: DataFrame) -> DataFrame:
    """Typed shop_orders -> (order_id, rejected, reason) for every row. A NULL
    time never rejects."""
    bad = F.coalesce(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"), F.lit(False))
    return orders.select("order_id", bad.alias("rejected"), F.when(bad, F.lit(DELIVERED_BEFORE_PURCHASE)).alias("reason"))


def quarantine_split(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean orders, rejected orders with their reason)."""
    bad = F.coalesce(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"), F.lit(False))
    return orders.where(~bad), orders.where(bad).withColumn("reason", F.lit(DELIVERED_BEFORE_PURCHASE))


def freight_total_check(fact: DataFrame, items: DataFrame, loaded_orders: DataFrame) -> DataFrame:
    """One row comparing fact freight with item freight of the loaded orders
    (``loaded_orders`` holds their order_id, e.g. the timeline or the fact).

    Item freight is summed per order first (a partial aggregate), so the
    membership join carries one row per order, not one per line."""
    zero = F.lit(Decimal("0.00")).cast(schemas.MONEY_SUM)
    per_order = short_ids(items).groupBy("order_id").agg(F.sum("freight_value").alias("f"))
    loaded = per_order.join(short_ids(loaded_orders.select("order_id")), "order_id", "left_semi").agg(F.coalesce(F.sum("f"), zero).cast(schemas.MONEY_SUM).alias("item_freight"))
    every = items.agg(F.coalesce(F.sum("freight_value"), zero).cast(schemas.MONEY_SUM).alias("all_item_freight"))
    in_fact = fact.agg(F.coalesce(F.sum("freight_value"), zero).cast(schemas.MONEY_SUM).alias("fact_freight"))
    return loaded.crossJoin(in_fact).crossJoin(every).select(
        "item_freight", "fact_freight", "all_item_freight", (F.col("item_freight") == F.col("fact_freight")).alias("equal")
    )


class FreightMismatchError(RuntimeError):
    pass


def enforce_freight(check: DataFrame) -> dict:
    row = check.first().asDict()
    if not row["equal"]:
        raise FreightMismatchError(f"fact freight {row['fact_freight']} != item freight {row['item_freight']}")
    return row


def load_reconciliation(orders: DataFrame, items: DataFrame, timeline: DataFrame, fact: DataFrame) -> DataFrame:
    """One row of counts through the load. Lines are counted per order first;
    one outer join against the raw order ids then yields both itemless orders
    and stray lines."""
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    ids = orders.select("order_id", F.col("order_purchase_timestamp").isNotNull().alias("valid"), F.lit(True).alias("known"))
    matched = ids.join(lines, "order_id", "full_outer").agg(
        F.count_if(F.col("known")).alias("raw_orders"),
        F.count_if(F.col("valid")).alias("loaded_orders"),
        F.count_if(F.col("valid") & F.col("lines").isNull()).alias("itemless_orders"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("lines"))), F.lit(0)).cast("bigint").alias("orphan_item_lines"),
    )
    facts = fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("seller_id") == UNKNOWN_SELLER).alias("unknown_seller_rows"))
    customers = timeline.agg(F.count_if(F.col("customer_state") == "UNKNOWN").alias("unknown_customer_orders"))
    repeats = items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_item_lines")
    )
    return matched.crossJoin(facts).crossJoin(customers).crossJoin(repeats).select(
        "raw_orders", "loaded_orders", (F.col("raw_orders") - F.col("loaded_orders")).alias("dropped_no_purchase"),
        "fact_rows", "itemless_orders", "unknown_seller_rows", "unknown_customer_orders", "orphan_item_lines", "repeated_item_lines",
    )


# DuckDB twins.
QUALITY_GATE_SQL = f"""WITH {TYPED_ORDERS_SQL}
SELECT count(*) AS orders,
  count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS distinct_order_ids,
  count(*) - (count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END)) AS excess_rows,
  count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS delivered_before_purchase,
  count(*) = count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS passed
FROM typed_orders"""

DQ_QUARANTINE_ORDERS_SQL = f"""WITH {TYPED_ORDERS_SQL}
SELECT order_id, coalesce(order_delivered_customer_date < order_purchase_timestamp, false) AS rejected,
  CASE WHEN order_delivered_customer_date < order_purchase_timestamp THEN 'delivered_before_purchase' END AS reason
FROM typed_orders"""

FREIGHT_TOTAL_CHECK_SQL = FACT_CTES + """
SELECT i.item_freight, f.fact_freight, a.all_item_freight, i.item_freight = f.fact_freight AS equal
FROM (SELECT CAST(coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS item_freight
      FROM order_items WHERE order_id IN (SELECT order_id FROM order_timeline)) i,
     (SELECT CAST(coalesce(sum(freight_value), 0) AS DECIMAL(28,2)) AS fact_freight FROM fact_deliveries) f,
     (SELECT CAST(coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS all_item_freight FROM order_items) a"""

LOAD_RECONCILIATION_SQL = FACT_CTES + """
SELECT (SELECT count(*) FROM shop_orders) AS raw_orders,
  (SELECT count(*) FROM order_timeline) AS loaded_orders,
  (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM order_timeline) AS dropped_no_purchase,
  (SELECT count(*) FROM fact_deliveries) AS fact_rows,
  (SELECT count(*) FROM order_timeline WHERE order_id NOT IN (SELECT order_id FROM order_items)) AS itemless_orders,
  (SELECT count(*) FROM fact_deliveries WHERE seller_id = 'UNKNOWN_SELLER') AS unknown_seller_rows,
  (SELECT count(*) FROM order_timeline WHERE customer_state = 'UNKNOWN') AS unknown_customer_orders,
  (SELECT count(*) FROM order_items WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_item_lines,
  (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_item_lines"""
