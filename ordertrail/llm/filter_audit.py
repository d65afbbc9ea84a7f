"""Audit of how text filters interact.

Which filter gets the credit for removing a document depends on the order in
which the filters run. A document leaves at the first filter that it fails, so
its removal step is the least position among its failed filters. With failures
as a matrix of masks (0 where a filter fails, infinity elsewhere) and orders as
a matrix of positions, the min-plus product of both gives every removal step
for every order at once. Documents with equal failures are interchangeable, so
Spark first counts them, and the matrices have a row per set of failures.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.text import kept_between_steps

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def removal_steps(failures: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Step at which each row of ``failures`` (documents x filters) leaves under
    each row of ``positions`` (orders x filters); the number of filters if never."""
    none = positions.shape[1]
    masks = np.where(failures, 0, none)
    return np.minimum((masks[:, None, :] + positions[None, :, :]).min(axis=2), none)


def audit_part(part: str, failures: np.ndarray, counts: np.ndarray, filters: str) -> pa.Table:
    """All orders and steps for one part. ``counts`` has, for each row of
    ``failures``, its documents and how many of them are good and toxic."""
    n = len(filters)
    orders = np.array(list(permutations(range(n))))
    positions = np.argsort(orders, axis=1)
    steps = removal_steps(failures, positions)
    lost = np.zeros((len(orders), n + 1, 3), np.int64)
    np.add.at(lost, (np.arange(len(orders))[None, :], steps), counts[:, None, :])
    removed = lost[:, :n, 0]
    failing = counts[:, 0] @ failures
    alone = counts[:, 0] @ (failures & (failures.sum(axis=1) == 1)[:, None])
    credit = np.zeros(n, np.int64)
    np.add.at(credit, orders, removed)
    names = ["".join(filters[k] for k in order) for order in orders]
    columns = [counts[:, 0].sum() - removed.cumsum(axis=1), removed, failing[orders] - removed, alone[orders], lost[:, :n, 1], lost[:, :n, 2], credit[orders]]
    return pa.table([pa.array([part] * len(orders) * n), pa.array(np.repeat(names, n)), pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))),
                     *(pa.array(c.ravel().astype(np.int64)) for c in columns)], names=[c.split()[0] for c in RESULT.split(", ")])


def audit_filters(judged: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each place in every order of all filters.

    ``judged`` has part, failed (bit k set if ``filters[k]`` fails), good and
    toxic (booleans), one row per document. Returns, for every part, order and
    step (from 1): documents kept after the step and removed by it, redundant
    (failing its filter, but removed earlier), unique_fails (failing no other
    filter), good_lost and toxic_lost (removed here), and shapley, what the
    filter removes summed over all orders. An empty table gives an empty result.
    """
    amounts = [F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")]
    counted = judged.groupBy("part", "failed").agg(*amounts)

    def run(rows: pa.Table) -> pa.Table:
        failed = rows["failed"].to_numpy()
        failures = (failed[:, None] >> np.arange(len(filters)) & 1).astype(bool)
        counts = np.column_stack([rows[c].to_numpy() for c in ("n", "good", "toxic")])
        return audit_part(rows["part"][0].as_py(), failures, counts, filters)

    return counted.groupBy("part").applyInArrow(run, RESULT)


def _own_failures(text: str) -> int:
    """Bits of the filters that look at one text alone: short, repetitive,
    shouting, symbols."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    failed = len(words) < 50
    failed |= (100 * len(set(words)) < 65 * len(words)) << 1
    failed |= (100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * len(text)) << 2
    return failed | (len(data.translate(None, SYMBOLS)) < len(data)) << 3


def judge_documents(docs: DataFrame) -> DataFrame:
    """doc_id, part and failed for every row of ``docs`` (doc_id, source, text).

    The filters, by bit: A fewer than 50 words; B under 65% of the words are
    different; C over 5% of the characters are capitals A to Z; D holds one of
    ``#$%&*|``; E the text is that of a document with a smaller id. NULL texts
    and sources count as empty; rows with one id and one text are no copies of
    each other, and a row without an id is no copy.
    """

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            failed = pa.array([_own_failures(t) for t in texts], pa.int32())
            content = pa.array([hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), failed, content], names=["doc_id", "part", "failed", "content"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    given = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    own = kept_between_steps(given.mapInArrow(run, f"doc_id {id_type}, part string, failed int, content binary"))
    # Each text is looked up by its content and its own id, so copies spread over all tasks.
    first = own.where("doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return own.join(first, ["doc_id", "content"], "left").select("doc_id", "part", F.when(copy, F.col("failed").bitwiseOR(F.lit(1 << 4))).otherwise(F.col("failed")).alias("failed"))


def document_filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of the five document filters per source. Documents that a row of
    ``labels`` (doc_id, quality, toxic) marks 1 count as good or toxic."""

    def marked(column: str) -> Column:
        return F.coalesce(F.max(F.col(column) == 1), F.lit(False))

    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(marked("quality").alias("good"), marked("toxic").alias("toxic"))
    judged = judge_documents(docs).join(known, "doc_id", "left")
    return audit_filters(judged, "ABCDE")
