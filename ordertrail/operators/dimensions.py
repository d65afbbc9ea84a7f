"""Dimension rows and the newest-row-wins merge used by every upsert.

``upsert_latest`` keeps, per key, the row with the greatest version (load
time); a stored row and a new row with the same version are identical by the
load's promise, and the remaining columns break any tie deterministically.
The merge is ``max(struct(version, ...))`` per key, a partial aggregate, so a
key repeated across many loads is collapsed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail import schemas
from ordertrail.operators.filters import require_not_null
from ordertrail.operators.timeline import sql_wall_time


def dim_customer_rows(customers: DataFrame) -> DataFrame:
    """Typed customers -> dimension columns; rows without customer_id dropped."""
    return require_not_null(customers, ["customer_id"]).select(*schemas.DIM_CUSTOMERS)


def dim_seller_rows(sellers: DataFrame) -> DataFrame:
    return require_not_null(sellers, ["seller_id"]).select(*schemas.DIM_SELLERS)


def dim_review_rows(reviews: DataFrame) -> DataFrame:
    """Typed reviews -> dimension columns; both ids required, comments dropped."""
    return require_not_null(reviews, ["review_id", "order_id"]).select(*schemas.DIM_REVIEWS)


def upsert_latest(current: DataFrame | None, updates: DataFrame, keys: list[str], version: str | None = "loaded_at") -> DataFrame:
    """Merge ``updates`` into ``current``: one row per key, newest ``version``
    wins. With ``version=None`` a new row replaces a stored one with the same
    key. Keys absent from ``updates`` keep their stored row."""
    cols = updates.columns
    rank_new = F.lit(1)
    merged = updates.withColumn("_from_update", rank_new)
    if current is not None:
        merged = merged.unionByName(current.select(*cols).withColumn("_from_update", F.lit(0)))
    others = [c for c in cols if c not in keys and c != version]
    order = ([version] if version else []) + ["_from_update"] + others
    newest = merged.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_newest"))
    return newest.select(*[F.col(k) if k in keys else F.col(f"_newest.{k}").alias(k) for k in cols])


def dim_customers(customers: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return upsert_latest(current, dim_customer_rows(customers), ["customer_id"])


def dim_sellers(sellers: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return upsert_latest(current, dim_seller_rows(sellers), ["seller_id"])


def dim_reviews(reviews: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return upsert_latest(current, dim_review_rows(reviews), ["order_id", "review_id"], version=None)


DIM_CUSTOMERS_SQL = """SELECT customer_id, customer_unique_id,
  CASE WHEN regexp_full_match(trim(customer_zip_code_prefix), '[0-9]+') THEN TRY_CAST(trim(customer_zip_code_prefix) AS INTEGER) END AS customer_zip_code_prefix,
  customer_city, customer_state, loaded_at
FROM (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL) c
WHERE loaded_at = (SELECT max(loaded_at) FROM customers c2 WHERE c2.customer_id = c.customer_id)"""

DIM_SELLERS_SQL = """SELECT seller_id,
  CASE WHEN regexp_full_match(trim(seller_zip_code_prefix), '[0-9]+') THEN TRY_CAST(trim(seller_zip_code_prefix) AS INTEGER) END AS seller_zip_code_prefix,
  seller_city, seller_state, loaded_at
FROM (SELECT DISTINCT * FROM sellers WHERE seller_id IS NOT NULL) s
WHERE loaded_at = (SELECT max(loaded_at) FROM sellers s2 WHERE s2.seller_id = s.seller_id)"""

DIM_REVIEWS_SQL = f"""SELECT DISTINCT review_id, order_id,
  TRY_CAST(trunc(TRY_CAST(trim(review_score) AS DECIMAL(38,10))) AS INTEGER) AS review_score,
  {sql_wall_time('review_creation_date')} AS review_creation_date,
  {sql_wall_time('review_answer_timestamp')} AS review_answer_timestamp
FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL"""
