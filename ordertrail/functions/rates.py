"""The delay-rate measure used by every lateness report.

``rows`` counts the group, ``known`` the rows whose lateness is known, ``late``
the late ones, and ``delay_rate_pct = 100 * late / known`` (NULL when nothing is
known). All three counts are algebraic, so Spark combines them map-side before
any shuffle and a hot group never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delay_rate_aggs(flag: str = "is_delayed") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count(flag).alias("known"),
        F.count_if(F.col(flag) == 1).alias("late"),
    ]


def delay_rate_pct(late: str = "late", known: str = "known") -> Column:
    return F.try_divide(F.col(late) * F.lit(100.0), F.col(known)).alias("delay_rate_pct")
