"""Ids at half their length while they travel.

Ids are mostly hexadecimal digests: 32 characters that hold 16 bytes and that
general compression hardly shortens. ``short_ids`` keeps such an id as its
bytes, behind a byte that no text starts with, in a column that is still a
string. Equal ids stay equal, so joins and groups give the same rows. Any other
text stays as it is. ``full_ids`` restores every id exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "seller_id", "product_id", "review_id")
_MARK = "X'FF'"


def short_id(name: str) -> Column:
    digits = F.unhex(name)
    return F.when(F.lower(F.hex(digits)) == F.col(name), F.concat(F.expr(_MARK), digits).cast("string")).otherwise(F.col(name))


def full_id(name: str) -> Column:
    held = F.col(name).cast("binary")
    return F.when(F.substring(held, 1, 1) == F.expr(_MARK), F.lower(F.hex(F.substring(held, 2, 2**31 - 1)))).otherwise(F.col(name))


def short_ids(df: DataFrame) -> DataFrame:
    return df.withColumns({c: short_id(c) for c in df.columns if c in ID_COLUMNS})


def full_ids(df: DataFrame) -> DataFrame:
    return df.withColumns({c: full_id(c) for c in df.columns if c in ID_COLUMNS})
