"""Send an external store only what changed in the stored fact.

An export compares the warehouse's newest state with the one that was exported
last, and adds the difference to the target folder as Parquet. One record in
the target then makes the export visible and notes the exported state, so a
stopped export shows nothing and is simply run again, and a repeated one sends
nothing twice. Spark does all writing, so both folders may be on any storage
that the cluster shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail import schemas
from ordertrail.sources import warehouse
from ordertrail.sources.versioned import State, StateLog, VersionedTable

CHANGES = "changes"
KEYS = ["order_id", "seller_id"]


def changed_rows(old: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """``change`` ('insert', 'update' or 'delete') and the new row of every key
    whose rows differ, NULL being equal to NULL. Deleted rows have only their
    key. Both tables hold a key at most once; the columns are those of ``new``."""
    values = [c for c in new.columns if c not in keys]

    def side(df: DataFrame, is_new: bool) -> DataFrame:
        row = F.struct(*[F.col(c) if c in df.columns else F.lit(None).cast(new.schema[c].dataType).alias(c) for c in values])
        return df.select(*keys, F.lit(is_new).alias("is_new"), row.alias("row"))

    both = side(new, True) if old is None else side(new, True).unionByName(side(old, False))
    pairs = both.groupBy(*keys).agg(F.max(F.when(F.col("is_new"), F.col("row"))).alias("new"), F.max(F.when(~F.col("is_new"), F.col("row"))).alias("old"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(change.alias("change"), *[F.col(c) if c in keys else F.col("new")[c].alias(c) for c in new.columns])


def _changed_folders(spark: SparkSession, root: str, old: State, new: State) -> tuple[DataFrame | None, DataFrame]:
    """The fact in both states, without months that lie in the same files."""
    store = warehouse.table(spark, root, warehouse.FACT)
    before, after = (store.partition_folders("purchase_month", s) for s in (old, new))
    same = [m for m, folders in after.items() if sorted(folders) == sorted(before.get(m, []))]
    tables = [None if df is None else df.where(~F.col("purchase_month").isin(same)) for df in (store.read(old), store.read(new))]
    return tables[0], tables[1]


def export_changes(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Send what changed in the warehouse's fact since the last export to
    ``target``; the first export sends every row. Returns what this one sent.

    The state exported last must still be stored, so a cleanup has to keep as
    many runs as lie between two exports."""
    source, log = warehouse.state_log(spark, root), StateLog(spark, target)
    now, seen = source.latest(), log.latest()
    store = VersionedTable(spark, f"{target.rstrip('/')}/{CHANGES}", log, CHANGES)
    exported = seen.progress.get(warehouse.FACT)
    before = State() if exported is None else source.at(exported)
    old, new = _changed_folders(spark, root, before, now)
    columns = schemas.FACT_COLUMNS
    changes = changed_rows(None if old is None else old.select(*columns), new.select(*columns), KEYS)
    _, path = store.write_version(changes, seen=seen)
    sent = spark.read.schema(changes.schema).parquet(path)
    folders = store.folders(seen) or []
    log.publish({} if sent.isEmpty() else {CHANGES: [*folders, path]}, seen, {warehouse.FACT: now.seq})
    return sent
