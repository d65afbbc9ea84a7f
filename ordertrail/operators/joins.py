"""Joins that survive hot keys.

A hash-partitioned join sends every row of one key to one task. Two keys are
hot in these tables: NULL (orders without a customer, lines without a
seller) and a few very large sellers. ``skew_safe_left_join`` handles both:

* Left rows with a NULL key can never match, so each joins on one of many
  stand-in keys that the right side lacks. They are scattered over many tasks
  instead of piling onto the one that owns ``hash(NULL)``.
* With ``hot_buckets > 1`` every keyed left row also gets a salt from a stable
  hash of its own columns, and the right side (one row per key) is repeated
  once per salt. A key that holds a third of the rows is then split over
  ``hot_buckets`` tasks. The right side grows ``hot_buckets`` times, so use it
  only for a dimension that is small next to the left side.

The salt is a deterministic hash, so a retried task rebuilds the same rows.
When Spark broadcasts the right side the salt costs only one extra column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH, SALT = "_join_key", "_join_salt"


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_source: Column,
    hot_buckets: int = 1,
    null_buckets: int = 64,
) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` where ``right`` is unique on the
    text column ``key``."""
    h = F.xxhash64(salt_source)
    spread = F.concat(F.lit("\0"), F.pmod(h, F.lit(null_buckets)).cast("string"))
    left = left.withColumn(MATCH, F.coalesce(F.col(key), spread))
    right = right.where(F.col(key).isNotNull()).withColumnRenamed(key, MATCH)
    if hot_buckets == 1:
        return left.join(right, MATCH, "left").drop(MATCH)
    left = left.withColumn(SALT, F.pmod(h, F.lit(hot_buckets)))
    right = right.withColumn(SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(hot_buckets - 1).cast("long"))))
    return left.join(right, [MATCH, SALT], "left").drop(MATCH, SALT)
