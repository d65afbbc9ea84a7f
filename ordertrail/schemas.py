"""Declared column types of the raw extracts and the warehouse tables.

Raw extracts carry times, zip prefixes and review scores as text. The typed
tables below are what every operator consumes; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, D, TS = StringType(), IntegerType(), DoubleType(), TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# Raw extracts, as exported.
RAW = {
    "shop_orders": _struct(("order_id", S), ("customer_id", S), ("order_status", S), *[(c, S) for c in ORDER_TIME_COLUMNS]),
    "order_items": _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "products": _struct(("product_id", S), ("product_category_name", S), ("product_weight_g", I)),
    "category_translation": _struct(("product_category_name", S), ("product_category_name_english", S)),
    "customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S), ("loaded_at", TS),
    ),
    "sellers": _struct(("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S), ("loaded_at", TS)),
    "order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", S), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
}

RAW_TABLES = list(RAW)

# Coordinates of places, which only the distance report reads.
ZIP_PLACES = _struct(("zip_code_prefix", S), ("state", S), ("latitude", D), ("longitude", D))

# Parcels handed to carriers, which only the carrier report reads.
PARCELS = _struct(("parcel_id", S), ("order_id", S), ("seller_id", S), ("carrier_id", S))

# Typed tables handed to the operators.
TYPED = {
    "shop_orders": _struct(("order_id", S), ("customer_id", S), ("order_status", S), *[(c, TS) for c in ORDER_TIME_COLUMNS]),
    "order_items": _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
    ),
    "products": RAW["products"],
    "category_translation": RAW["category_translation"],
    "customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S), ("loaded_at", TS),
    ),
    "sellers": _struct(("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S), ("loaded_at", TS)),
    "order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
}

ORDER_TIMELINE = _struct(
    ("order_id", S), ("customer_id", S), ("order_status", S), *[(c, TS) for c in ORDER_TIME_COLUMNS],
    ("lead_time_days", D), ("seller_processing_days", D), ("carrier_transit_days", D), ("sla_breach_days", D),
    ("is_delayed", I), ("purchase_hour", I), ("customer_state", S), ("purchase_month", I),
)

FACT_COLUMNS = [
    "order_id", "customer_id", "seller_id", "order_status", *ORDER_TIME_COLUMNS,
    "lead_time_days", "seller_processing_days", "carrier_transit_days", "sla_breach_days",
    "is_delayed", "freight_value", "purchase_hour", "route", "customer_state", "seller_state",
    "primary_category", "purchase_month",
]

FACT_DELIVERIES = _struct(
    ("order_id", S), ("customer_id", S), ("seller_id", S), ("order_status", S), *[(c, TS) for c in ORDER_TIME_COLUMNS],
    ("lead_time_days", D), ("seller_processing_days", D), ("carrier_transit_days", D), ("sla_breach_days", D),
    ("is_delayed", I), ("freight_value", MONEY), ("purchase_hour", I), ("route", S), ("customer_state", S),
    ("seller_state", S), ("primary_category", S), ("purchase_month", I),
)

SCORED_FACT = StructType(FACT_DELIVERIES.fields + [StructField("predicted_delay_probability", D, True)])

# The warehouse table as exported: 21 columns, narrow floats, no partition column.
EXPORT_FACT = _struct(
    ("order_id", S), ("customer_id", S), ("seller_id", S), ("order_status", S), *[(c, TS) for c in ORDER_TIME_COLUMNS],
    ("lead_time_days", FloatType()), ("seller_processing_days", FloatType()), ("carrier_transit_days", FloatType()),
    ("sla_breach_days", FloatType()), ("is_delayed", I), ("freight_value", FloatType()), ("purchase_hour", I),
    ("route", S), ("customer_state", S), ("seller_state", S), ("primary_category", S),
    ("predicted_delay_probability", FloatType()),
)
EXPORT_NOT_NULL = ["order_id", "customer_id", "seller_id", "order_status", "order_purchase_timestamp", "route", "customer_state", "seller_state"]

DIM_CUSTOMERS = TYPED["customers"].fieldNames()[:5] + ["loaded_at"]
DIM_SELLERS = TYPED["sellers"].fieldNames()
DIM_REVIEWS = ["review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"]
