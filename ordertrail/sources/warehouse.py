"""The stored warehouse: the fact partitioned by purchase month, and three
dimensions under one root folder, published together as one state.

Fact layout: rows are range-partitioned on (purchase_month, customer_state,
seller_state, purchase time, order, seller) and sorted within each task, then
written with ``partitionBy('purchase_month')``. A large month (a sale peak) is
spread over several tasks instead of one, and each file is sorted on the
warehouse sort key, so Parquet min/max statistics skip row groups for state
and time filters. Month filters prune whole directories.

Dimension layout: rows lie in buckets by a hash of their key, one file each.
A load reads and replaces only the buckets that its keys fall into.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.functions import full_id, full_ids, short_ids
from ordertrail.sources.versioned import BUCKET, VERSION, State, StateLog, VersionedTable, written_here

log = logging.getLogger(__name__)

FACT = "fact_deliveries"
DIMENSIONS = ("dim_customers", "dim_sellers", "dim_reviews")
FACT_SORT_KEY = ["purchase_month", "customer_state", "seller_state", "order_purchase_timestamp", "order_id", "seller_id"]
#: Size that merged files have at most.
FILE_BYTES = 256 << 20
#: Rows that a dimension's bucket holds on average before the buckets are split.
BUCKET_ROWS = 2_000_000


def state_log(spark: SparkSession, root: str) -> StateLog:
    return StateLog(spark, root)


def table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/{name}", state_log(spark, root), name)


def fact_layout(fact: DataFrame) -> DataFrame:
    return full_ids(short_ids(fact).repartitionByRange(*FACT_SORT_KEY)).sortWithinPartitions(*FACT_SORT_KEY)


class Snapshot:
    """All stored tables as of one state (default: the newest). A refresh that
    publishes meanwhile changes nothing here."""

    def __init__(self, spark: SparkSession, root: str, state: State | None = None):
        self.spark, self.root = spark, root
        self.state = state or state_log(spark, root).latest()

    def read(self, name: str) -> DataFrame | None:
        return table(self.spark, self.root, name).read(self.state)

    def fact(self) -> DataFrame:
        fact = self.read(FACT)
        if fact is None:
            raise ValueError(f"no stored fact under {self.root}")
        return fact


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Temp views over the stored tables, all of one state."""
    snapshot, names = Snapshot(spark, root), []
    for name in (FACT, *DIMENSIONS):
        df = snapshot.read(name)
        if df is not None:
            df.createOrReplaceTempView(name)
            names.append(name)
    return names


def warehouse_sql(spark: SparkSession, root: str, sql: str) -> DataFrame:
    """Run a user's SQL over the stored fact and dimensions."""
    register_views(spark, root)
    return spark.sql(sql)


def write_months(store: VersionedTable, seen: State, rebuilt: DataFrame, months: list[int]) -> list[str]:
    """Write ``rebuilt``'s rows of some months as new folders, not yet visible.
    Returns the folders of the whole fact with these months replaced: every
    other month goes on using its own files."""
    stored = store.read(seen)
    kept = [f for month, folders in store.partition_folders("purchase_month", seen).items() if month not in months for f in folders]
    rows = stored.limit(0).unionByName(rebuilt.where(F.col("purchase_month").isin(months)), allowMissingColumns=True).select(*stored.columns)
    _, path = store.write_version(fact_layout(rows), partition_by=["purchase_month"], seen=seen)
    if not store.spark.read.schema(rows.schema).parquet(path).isEmpty():
        kept.append(path)
    elif not kept:  # a file without rows keeps the table's columns
        kept.append(store.write_version(rows.limit(0), seen=seen)[1])
    return kept


def _month_contents(fact: DataFrame) -> dict[int, tuple]:
    """Number of rows and two sums of row hashes by month."""
    values = [v for c in sorted(fact.columns) for v in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return {r[0]: tuple(r[1:]) for r in fact.groupBy("purchase_month").agg(F.count(F.lit(1)), *sums).collect()}


def replace_fact(store: VersionedTable, seen: State, fact: DataFrame) -> list[str]:
    """Write the whole fact anew, not yet visible, and return its folders. Months
    that hold the same rows as in a state go on using their files."""
    stored = store.read(seen)
    if stored is None or sorted(stored.dtypes) != sorted(fact.dtypes):
        return [store.write_version(fact_layout(fact), partition_by=["purchase_month"], seen=seen)[1]]
    old, new = _month_contents(stored), _month_contents(fact)
    months = [m for m in old.keys() | new.keys() if old.get(m) != new.get(m)]
    return write_months(store, seen, fact, months) if months else store.folders(seen)


def overwrite_months(spark: SparkSession, root: str, rebuilt: DataFrame, months: list[int]) -> None:
    """Replace the stored fact's partitions for ``months`` with ``rebuilt``'s
    rows of those months. Readers see all new months at once or none. Months
    in the list without rebuilt rows end empty; columns that only the stored
    fact has are NULL in the new rows."""
    store = table(spark, root, FACT)
    seen = store.log.latest()
    if store.folders(seen) is None:
        raise ValueError(f"no stored fact under {root}")
    store.publish(seen, *write_months(store, seen, rebuilt, months))


def append_batch(spark: SparkSession, root: str, rows: DataFrame, stream: str, batch: int) -> None:
    """Add a stream's batch of fact rows to the stored fact. The state that
    shows the rows also notes the batch, so a repeated batch is left out."""
    store = table(spark, root, FACT)
    seen = store.log.latest()
    if seen.progress.get(stream, -1) >= batch:
        return
    stored = store.read(seen)
    if stored is not None:
        rows = stored.limit(0).unionByName(rows, allowMissingColumns=True)
    _, path = store.write_version(rows, partition_by=["purchase_month"], seen=seen)
    added = [] if spark.read.schema(rows.schema).parquet(path).isEmpty() else [path]
    changes = {FACT: [*(store.folders(seen) or []), *added]} if added else {}
    store.log.publish(changes, seen, {stream: batch})


def _bucket(keys: list[str] | list[Column], buckets: int) -> Column:
    """Number of a row's bucket. Numbers start at the count of buckets, which
    is a power of two, so that each number also tells the count."""
    return (F.pmod(F.xxhash64(*keys), F.lit(buckets)) + buckets).cast("int")


def upsert_buckets(store: VersionedTable, seen: State, updates: DataFrame, keys: list[str],
                   merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[str]:
    """Merge ``updates`` into a table as stored in a state, and write the
    buckets that this changes as a new version, not yet visible. Returns the
    folders of the whole table: every other bucket goes on using its own file.

    ``merge`` takes the stored rows (None if there are none) and the updates,
    and returns one row per key. Once buckets have grown past ``BUCKET_ROWS``,
    the whole table is written again in more of them."""
    stored, folders = store.read_folders(seen), store.partition_folders(BUCKET, seen)
    buckets = 1 << (max(folders).bit_length() - 1) if folders else 0
    rows = (0 if stored is None else stored.count()) + (0 if folders else updates.count())
    kept = []
    if not folders or rows > buckets * BUCKET_ROWS:
        buckets = 1 << max(0, -(-rows // BUCKET_ROWS) - 1).bit_length()
    else:
        touched = {r[0] for r in updates.select(_bucket(keys, buckets)).distinct().collect()}
        if not touched:
            return store.folders(seen)
        kept = [f for number, found in folders.items() if number not in touched for f in found]
        stored = stored.where(F.col(BUCKET).isin([*touched]))
    merged = merge(None if stored is None else short_ids(stored.select(*updates.columns)), short_ids(updates))
    if rows == 0:  # a file without rows keeps the table's columns
        return [store.write_version(full_ids(merged), seen=seen)[1]]
    laid_out = full_ids(merged.withColumn(BUCKET, _bucket([full_id(k) for k in keys], buckets)).repartition(BUCKET))
    return [*kept, store.write_version(laid_out, partition_by=[BUCKET], seen=seen)[1]]


def _split_up(store: VersionedTable, seen: State, by: str) -> dict[int, int]:
    """How many files each value of ``by`` needs, for values that have more."""
    stored = store.read_folders(seen)
    if stored is None:
        return {}
    files = stored.select(F.col(by).alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
    needed = F.ceil(F.sum("size") / FILE_BYTES).cast("int").alias("needed")
    return {r["value"]: r["needed"] for r in files.groupBy("value").agg(needed, F.count(F.lit(1)).alias("n")).where("n > needed").collect()}


def merge_small_files(spark: SparkSession, root: str) -> State:
    """Write months that lie in more files than their size asks for again, and
    publish all of them at once. Their rows stay the same. Dimensions have one
    file per bucket, so there is nothing to merge."""
    states = state_log(spark, root)
    seen = states.latest()
    fact = table(spark, root, FACT)
    months = _split_up(fact, seen, "purchase_month")
    if not months:
        return seen
    kept = [f for month, folders in fact.partition_folders("purchase_month", seen).items() if month not in months for f in folders]
    needed = F.coalesce(*[F.when(F.col("purchase_month") == m, n) for m, n in months.items()])
    part = F.pmod(F.xxhash64("order_id"), needed)
    rows = short_ids(fact.read(seen).where(F.col("purchase_month").isin([*months])))
    merged = full_ids(rows.repartition("purchase_month", part)).sortWithinPartitions(*FACT_SORT_KEY)
    path = fact.write_version(merged, partition_by=["purchase_month"], seen=seen)[1]
    return states.publish({FACT: [*kept, path]}, seen, same_rows=True)


def clean_up(spark: SparkSession, root: str, runs: int = 2) -> tuple[list[State], list[str]]:
    """Merge small files, then delete table folders that the states after the
    last ``runs`` runs do not need. Run it while no other job writes.

    Only folders that this process wrote itself are deleted. Returns the kept
    states, newest first, and outdated folders of other processes, which are
    left to their owner."""
    merge_small_files(spark, root)
    kept = state_log(spark, root).newest(runs)
    needed = {folder for state in kept for folders in state.tables.values() for folder in folders}
    base = root.rstrip("/") + "/"

    def outdated(folder: str) -> list[str]:
        """The folder, or only some of its partitions if a state needs others."""
        if folder in needed:
            return []
        if not any(n.startswith(folder + "/") for n in needed):
            return [folder]
        return [f for f in _folders(spark, folder + "/", "*=*") if f not in needed]

    for folder in sorted(o for f in written_here if f.startswith(base) for o in outdated(f)):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        written_here.discard(folder)
    left = [o for f in _folders(spark, base, f"*/data/{VERSION}=*") for o in outdated(f)]
    if left:
        log.warning("%d outdated table folders of other processes remain under %s", len(left), root)
    return kept, left


def _folders(spark: SparkSession, base: str, below: str) -> list[str]:
    """Folders that fit a pattern below ``base``, named as the states name them."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(base + below)
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(base + "/".join(f.getPath().toString().rsplit("/", below.count("/") + 1)[1:]) for f in found)
