"""Typed reads of text columns that arrive dirty.

Every cast is a ``try_cast`` so that bad values become NULL under ANSI mode
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip_prefix_int(c: str | Column) -> Column:
    """Zip prefix text -> int: the trimmed text must be all digits and fit in 32
    bits; leading zeros are dropped. Anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def review_score_int(c: str | Column) -> Column:
    """Score text -> int: the trimmed text read as a decimal number and
    truncated toward zero ('4.7' -> 4, '5.0' -> 5, ' 4' -> 4), else NULL."""
    return F.trim(_col(c)).try_cast("decimal(38,10)").try_cast("int")


def to_cents(c: str | Column) -> Column:
    """Money -> DECIMAL(18,2), rounded half up to cents."""
    return _col(c).try_cast("decimal(18,2)")
