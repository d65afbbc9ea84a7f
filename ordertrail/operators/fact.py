"""The delivery fact: one row per order and seller.

Plan, and why it is shaped this way at scale:

1. ``order_seller_bridge`` rolls item lines up to (order, seller) *before*
   any join. The lines are shuffled once, by order: an order has few lines, so
   combining them before the shuffle would save next to nothing, and the roll-up
   stays where the next join needs it. It keeps the product of the
   lowest-numbered line, so the product lookup touches one row per (order,
   seller) instead of one per line.
2. The order timeline, which already has the destination state, joins the
   bridge on order_id. Customers join before this seller fan-out.
3. Products get their English category from the translation table, which is
   fixed in size (tens of rows); Spark broadcasts it on its own size estimate.
4. The seller's state comes from the newest sellers row through a salted join
   (``skew_safe_left_join``), because a few sellers hold a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail import schemas
from ordertrail.operators.joins import skew_safe_left_join
from ordertrail.operators.timeline import ORDER_TIMELINE_CTES, UNKNOWN, latest_by_key, timeline_spans

UNKNOWN_SELLER = "UNKNOWN_SELLER"
SELLER_SALT_BUCKETS = 16


def order_seller_bridge(items: DataFrame) -> DataFrame:
    """Typed order_items -> (order_id, seller_id, freight_value, first_product_id).

    Freight is the sum of the lines' cent-rounded freight, every line counted
    (repeated lines too), NULL when all are NULL. ``first_product_id`` is the
    product on the lowest order_item_id line; repeated lines are identical, so
    ties do not matter."""
    return items.repartition("order_id").groupBy("order_id", "seller_id").agg(
        F.sum("freight_value").cast(schemas.MONEY).alias("freight_value"),
        F.min_by("product_id", "order_item_id").alias("first_product_id"),
    )


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """product_id -> English category name, by exact text; repeated translation
    rows count once. Untranslated categories stay NULL."""
    english = translation.dropDuplicates(["product_category_name"])
    return products.select("product_id", "product_category_name").join(english, "product_category_name", "left").select(
        "product_id", F.col("product_category_name_english").alias("primary_category")
    )


def seller_states(sellers: DataFrame) -> DataFrame:
    """seller_id -> state on its newest sellers row (may be NULL)."""
    return latest_by_key(sellers, "seller_id", ["seller_state"])


def with_primary_category(bridge: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    cats = product_categories(products, translation).withColumnRenamed("product_id", "first_product_id")
    return skew_safe_left_join(bridge, cats, "first_product_id", F.col("order_id")).drop("first_product_id")


def _with_items(orders: DataFrame, items: DataFrame, products: DataFrame | None, translation: DataFrame | None) -> DataFrame:
    """One row per order and seller; with products also the primary category."""
    per_seller = orders.join(order_seller_bridge(items), "order_id", "left")
    return per_seller.drop("first_product_id") if products is None else with_primary_category(per_seller, products, translation)


def fact_core(spans: DataFrame, items: DataFrame, products: DataFrame | None = None, translation: DataFrame | None = None) -> DataFrame:
    """The fact's rows without its state lookups: timeline columns (with or
    without the destination state), the seller (NULL filled with
    UNKNOWN_SELLER), the group's freight and, when products and translation
    are given, the primary category. Every lookup of the full fact is a left
    join on a unique key, so the rows here are exactly the fact's rows.
    Reports that need no state or route use this and skip those shuffles."""
    return _with_items(spans, items, products, translation).withColumn("seller_id", F.coalesce("seller_id", F.lit(UNKNOWN_SELLER)))


def fact_from_timeline(timeline: DataFrame, items: DataFrame, products: DataFrame | None, translation: DataFrame | None, sellers: DataFrame) -> DataFrame:
    """Order timeline + typed item, product, translation and sellers tables ->
    delivery fact with the columns of ``schemas.FACT_COLUMNS``. Without
    products and translation the category lookup is skipped and the result
    has every fact column but ``primary_category`` (for the delay model)."""
    return finish_fact(_with_items(timeline, items, products, translation), seller_states(sellers))


def finish_fact(per_seller: DataFrame, states: DataFrame) -> DataFrame:
    """Timeline rows fanned out per seller + the seller_id -> seller_state
    lookup -> fact columns, with the UNKNOWN fillers and the route."""
    with_state = skew_safe_left_join(
        per_seller, states, "seller_id", F.concat_ws("|", "order_id", "seller_id"), hot_buckets=SELLER_SALT_BUCKETS
    )
    # Computed again from the times here, so that no shuffle before carries them.
    with_state = timeline_spans(with_state)
    seller_state = F.coalesce("seller_state", F.lit(UNKNOWN))
    return with_state.select(
        "order_id",
        "customer_id",
        F.coalesce("seller_id", F.lit(UNKNOWN_SELLER)).alias("seller_id"),
        *schemas.FACT_COLUMNS[3:14],
        "freight_value",
        "purchase_hour",
        F.concat(seller_state, F.lit(" -> "), F.col("customer_state")).alias("route"),
        "customer_state",
        seller_state.alias("seller_state"),
        *(["primary_category"] if "primary_category" in with_state.columns else []),
        "purchase_month",
    )


# DuckDB twin: the fact as CTEs over the raw-table views.
FACT_CTES = ORDER_TIMELINE_CTES + """,
bridge AS (
  SELECT order_id, seller_id,
    CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS freight_value,
    arg_min_null(product_id, order_item_id) AS first_product_id
  FROM order_items GROUP BY order_id, seller_id
),
translation AS (
  SELECT product_category_name, any_value(product_category_name_english) AS product_category_name_english
  FROM category_translation GROUP BY product_category_name
),
categories AS (
  SELECT p.product_id, t.product_category_name_english AS primary_category
  FROM products p LEFT JOIN translation t ON p.product_category_name = t.product_category_name
),
seller_latest AS (
  SELECT seller_id, arg_max_null(seller_state, loaded_at) AS seller_state
  FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id
),
fact_deliveries AS (
  SELECT t.order_id, t.customer_id, coalesce(b.seller_id, 'UNKNOWN_SELLER') AS seller_id, t.order_status,
    t.order_purchase_timestamp, t.order_approved_at, t.order_delivered_carrier_date,
    t.order_delivered_customer_date, t.order_estimated_delivery_date,
    t.lead_time_days, t.seller_processing_days, t.carrier_transit_days, t.sla_breach_days, t.is_delayed,
    b.freight_value, t.purchase_hour,
    coalesce(s.seller_state, 'UNKNOWN') || ' -> ' || t.customer_state AS route,
    t.customer_state, coalesce(s.seller_state, 'UNKNOWN') AS seller_state,
    c.primary_category, t.purchase_month
  FROM order_timeline t
  LEFT JOIN bridge b ON t.order_id = b.order_id
  LEFT JOIN categories c ON b.first_product_id = c.product_id
  LEFT JOIN seller_latest s ON b.seller_id = s.seller_id
)"""

FACT_DELIVERIES_SQL = FACT_CTES + "\nSELECT * FROM fact_deliveries"
