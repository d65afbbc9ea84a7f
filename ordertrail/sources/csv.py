"""CSV readers for exports of the raw tables.

``read_csv_by_header`` binds columns by the header names and keeps every
value as text; quoted fields may hold line breaks, quotes (doubled) and
commas. ``multiLine`` stops Spark from splitting a file across tasks, so it
is on only where records can span lines (reviews); other exports stay
splittable. ``csv_scan`` infers types the way an exploration notebook does;
loads that feed the warehouse declare types instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail import schemas


def _reader(spark: SparkSession, multiline: bool):
    return (
        spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", multiline).option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_csv_by_header(spark: SparkSession, path: str, columns: list[str], multiline: bool = False, keep_empty: bool = False) -> DataFrame:
    """Every named column as text, matched by header name, in ``columns`` order.
    Empty fields are NULL; with ``keep_empty``, quoted ones are empty text."""
    reader = _reader(spark, multiline).option("inferSchema", False)
    df = (reader.option("nullValue", "\0") if keep_empty else reader).csv(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return df.select([F.col(c).cast("string").alias(c) for c in columns])


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_by_header(spark, path, schemas.RAW["order_reviews"].fieldNames(), multiline=True)


def csv_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Header CSV with inferred types (or the given schema)."""
    reader = _reader(spark, multiline=False)
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)


def csv_header(columns: list[str]) -> str:
    return ",".join('"' + c.replace('"', '""') + '"' for c in columns)


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Every non-NULL field quoted with inner quotes doubled, NULL as an
    empty unquoted field, UTF-8, a header line at the top of every file.

    Each line is built by Spark expressions; a per-partition Arrow step only
    puts the header in front of the partition's lines, so the export stays
    split across tasks."""
    columns, header = df.columns, csv_header(df.columns)

    def quoted(c: str):
        text = F.col(c).cast("string")
        return F.when(text.isNotNull(), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(F.lit(""))

    lines = df.select(F.concat_ws(",", *[quoted(c) for c in columns]).alias("value"))

    def with_header(batches):
        import pyarrow as pa

        first = True
        for batch in batches:
            if first:
                yield pa.RecordBatch.from_pylist([{"value": header}], schema=batch.schema)
                first = False
            yield batch

    lines.mapInArrow(with_header, "value string").write.mode("errorifexists").text(path)
