"""Read the seven raw extracts by column name and type them.

Columns always bind by name, never by position, so a reordered export reads
the same. Types are declared (see ``ordertrail.schemas``); nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ordertrail import schemas
from ordertrail.functions import parse_wall_time, review_score_int, to_cents, zip_prefix_int


class MissingSourceError(RuntimeError):
    """A raw table, or one of its columns, is absent."""


#: CSV exports that are not named after their table.
CSV_NAMES = {"shop_orders": "orders"}


def table_path(table_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(table_dir, f"{CSV_NAMES.get(name, name) if fmt == 'csv' else name}.{fmt}")


def select_declared(df: DataFrame, name: str) -> DataFrame:
    """Select a raw table's declared columns by name, cast to their raw types."""
    schema = schemas.RAW[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingSourceError(f"table {name} lacks columns {missing}")
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_table(spark: SparkSession, table_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table. Parquet binds by column name natively; CSV exports are
    read as text by header name (multi-line records only for reviews, whose
    comments hold line breaks). They stay text until ``type_table``, so that
    ``parse_report`` can count what fails to parse."""
    path = table_path(table_dir, name, fmt)
    try:
        if fmt == "csv":
            from ordertrail.sources.csv import read_csv_by_header

            return read_csv_by_header(spark, path, schemas.RAW[name].fieldNames(), multiline=name == "order_reviews", keep_empty=True)
        df = spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        raise MissingSourceError(f"raw table {name} is missing at {path}") from exc
    return select_declared(df, name)


def load_raw_tables(spark: SparkSession, table_dir: str, names: list[str] | None = None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All (or the named) raw tables; fails naming the first one that is missing."""
    return {n: read_raw_table(spark, table_dir, n, fmt) for n in (names or schemas.RAW_TABLES)}


def _typed_columns(name: str) -> dict[str, Column]:
    """Expression that turns each raw column into its declared type."""
    return {f.name: F.col(f.name).try_cast(f.dataType) for f in schemas.RAW[name].fields if f.dataType != schemas.S} | _parsed_columns(name)


def _parsed_columns(name: str) -> dict[str, Column]:
    if name == "shop_orders":
        return {c: parse_wall_time(c) for c in schemas.ORDER_TIME_COLUMNS}
    if name == "order_items":
        return {"shipping_limit_date": parse_wall_time("shipping_limit_date"), "price": to_cents("price"), "freight_value": to_cents("freight_value")}
    if name == "customers":
        return {"customer_zip_code_prefix": zip_prefix_int("customer_zip_code_prefix")}
    if name == "sellers":
        return {"seller_zip_code_prefix": zip_prefix_int("seller_zip_code_prefix")}
    if name == "order_reviews":
        return {
            "review_score": review_score_int("review_score"),
            "review_creation_date": parse_wall_time("review_creation_date"),
            "review_answer_timestamp": parse_wall_time("review_answer_timestamp"),
        }
    return {}


def type_table(df: DataFrame, name: str) -> DataFrame:
    """Raw table -> typed table (same columns, declared types)."""
    typed = _typed_columns(name)
    return df.select([typed.get(c, F.col(c)).alias(c) for c in schemas.RAW[name].fieldNames()])


def load_typed_tables(spark: SparkSession, table_dir: str, names: list[str] | None = None, fmt: str = "parquet") -> dict[str, DataFrame]:
    raw = load_raw_tables(spark, table_dir, names, fmt)
    return {n: type_table(df, n) for n, df in raw.items()}


def parse_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, raw NULLs, and non-NULL values whose typed
    value is NULL. One aggregate pass per table; the union runs as one job."""
    parts = []
    for name, df in raw.items():
        typed = _typed_columns(name)
        cols = schemas.RAW[name].fieldNames()
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
            if c in typed:
                aggs.append(F.count_if(F.col(c).isNotNull() & typed[c].isNull()).alias(f"f__{c}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"f__{c}"))
        one = df.agg(*aggs)
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("raw_nulls"), F.col(f"f__{c}").alias("failed")) for c in cols])
        ).alias("s")
        parts.append(one.select(F.lit(name).alias("table_name"), "rows", stacked).select("table_name", "s.column_name", "rows", "s.raw_nulls", "s.failed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
