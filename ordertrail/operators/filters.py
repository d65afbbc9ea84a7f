"""Small named row and column steps used across the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# NULL fillers applied after the fact's joins.
SENTINELS = {
    "seller_id": "UNKNOWN_SELLER",
    "customer_id": "UNKNOWN_CUSTOMER",
    "order_status": "UNKNOWN",
    "seller_state": "UNKNOWN",
    "customer_state": "UNKNOWN",
}


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the named columns, in that order."""
    return df.select(*columns)


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows missing any of the named columns."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_status(df: DataFrame, statuses: str | list[str], column: str = "order_status") -> DataFrame:
    """Keep rows whose status is exactly one of ``statuses``."""
    wanted = [statuses] if isinstance(statuses, str) else list(statuses)
    return df.where(F.col(column).isin(wanted))


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value is known and above zero."""
    return df.where(F.col(column) > 0)


def fill_sentinels(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Replace NULL in the mapped columns that exist in ``df``."""
    mapping = {k: v for k, v in (mapping or SENTINELS).items() if k in df.columns}
    return df.fillna(mapping)


def row_counts(df: DataFrame, key: str) -> DataFrame:
    """One row: rows and distinct non-NULL keys."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
