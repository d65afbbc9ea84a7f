"""Stored tables as immutable versions, and a log of states that names them.

Each write goes to a fresh folder ``<table>/data/table_version=v<seq>-<id>``.
Nothing shows until a state is published: a one-line record under
``<log>/_commits`` that names the folders of every table at once. Readers take
the newest state, so all tables they read belong together, also while a job is
writing. A state may take over unchanged partitions of earlier ones without
copying them, and files never change once written. A stopped job leaves only
folders that no state names; running it again writes new ones.

Everything goes through Spark's own readers and writers, so the root may be
any file system the cluster shares (HDFS, object store, NFS).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_RECORD = "seq long, run long, id string, tables map<string, array<string>>, progress map<string, long>"
VERSION = "table_version"
#: Folder level that splits a table by a hash of its key. Readers don't see it.
BUCKET = "key_bucket"

#: Table folders that this process has written, the only ones it may delete.
written_here: set[str] = set()


@dataclass(frozen=True)
class State:
    """Folders of every table at one time, and the last batch of every stream
    that its tables hold. States of one run hold the same rows."""

    seq: int = -1
    run: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)


class StateLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def newest(self, runs: int) -> list[State]:
        """The last state of each of the newest runs, newest first."""
        try:
            records = self.spark.read.schema(_RECORD).json(f"{self.root}/_commits/*")
        except AnalysisException:
            return []
        last = records.where("seq IS NOT NULL").groupBy("run").agg(F.max_by(F.struct("seq", "tables", "progress"), F.struct("seq", "id")).alias("state"))
        rows = last.select("run", "state.*").orderBy(F.desc("seq")).limit(runs).collect()
        return [State(r["seq"], r["run"], r["tables"] or {}, r["progress"] or {}) for r in rows]

    def latest(self) -> State:
        return next(iter(self.newest(1)), State())

    def at(self, seq: int) -> State:
        """The state with a sequence number."""
        row = self.spark.read.schema(_RECORD).json(f"{self.root}/_commits/{seq:012d}-*").where("seq IS NOT NULL").orderBy(F.desc("id")).first()
        return State(row["seq"], row["run"], row["tables"] or {}, row["progress"] or {})

    def publish(self, changes: dict[str, list[str]], seen: State, progress: dict[str, int] | None = None, same_rows: bool = False) -> State:
        """Make new folders of some tables current, all at once. Other tables
        stay as they are; ``same_rows`` says that the changed ones hold the same
        rows in other files, which is no run of its own. ``seen`` is the state that the changes build on: if
        another writer has since published one of these tables, this fails
        instead of undoing its work. Every attempt has a record folder of its
        own, so one that stopped here does not block the next."""
        now = self.latest()
        lost = [name for name in changes if now.tables.get(name) != seen.tables.get(name)]
        if lost:
            raise RuntimeError(f"{', '.join(lost)} under {self.root}: published by another writer meanwhile")
        state = State(now.seq + 1, now.run + (not same_rows), {**now.tables, **changes}, {**now.progress, **(progress or {})})
        name = uuid.uuid4().hex[:12]
        record = self.spark.createDataFrame([(state.seq, state.run, name, state.tables, state.progress)], _RECORD).coalesce(1)
        record.write.mode("errorifexists").json(f"{self.root}/_commits/{state.seq:012d}-{name}")
        return state


class VersionedTable:
    """One table of a log. Without a log it has one of its own."""

    def __init__(self, spark: SparkSession, root: str, log: StateLog | None = None, name: str = "table"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.log = log or StateLog(spark, self.root)

    def folders(self, state: State | None = None) -> list[str] | None:
        """The table's folders in a state (default: the newest), or None if it
        was never stored."""
        return (state or self.log.latest()).tables.get(self.name)

    def current(self) -> tuple[int, list[str]] | None:
        """(sequence number, data folders) of the newest state with this table."""
        state = self.log.latest()
        return (state.seq, state.tables[self.name]) if self.name in state.tables else None

    def read(self, state: State | None = None) -> DataFrame | None:
        """The table in a state (default: the newest), or None when it was
        never stored."""
        stored = self.read_folders(state)
        return None if stored is None else stored.drop(VERSION, BUCKET)

    def read_folders(self, state: State | None = None) -> DataFrame | None:
        """Like ``read``, with the version folder of every row as a column, and
        its bucket if the table has buckets."""
        folders = self.folders(state)
        return None if folders is None else self.spark.read.option("basePath", f"{self.root}/data").parquet(*folders)

    def partition_folders(self, column: str, state: State | None = None) -> dict[int | str, list[str]]:
        """Folders of the table by value of its partition column."""
        stored = self.read_folders(state)
        found = [] if stored is None or column not in stored.columns else stored.select(VERSION, column).distinct().collect()
        folders: dict[int | str, list[str]] = {}
        for version, value in found:
            folders.setdefault(value, []).append(f"{self.root}/data/{VERSION}={version}/{column}={value}")
        return folders

    def new_folder(self, seen: State) -> str:
        """A folder for a new version that builds on a state."""
        path = f"{self.root}/data/{VERSION}=v{seen.seq + 1:012d}-{uuid.uuid4().hex[:12]}"
        written_here.add(path)
        return path

    def write_version(self, df: DataFrame, partition_by: list[str] | None = None, seen: State | None = None) -> tuple[State, str]:
        """Write ``df`` as a new, not yet visible version; returns the state
        that it builds on (default: the newest) and its folder."""
        seen = seen or self.log.latest()
        path = self.new_folder(seen)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return seen, path

    def publish(self, seen: State, *paths: str) -> State:
        """Make a written version, held in one or more folders, current."""
        return self.log.publish({self.name: [*paths]}, seen)

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        seen, path = self.write_version(df, partition_by)
        self.publish(seen, path)
        return path
