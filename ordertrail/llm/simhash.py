"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints are cut into two halves. Two fingerprints within two bits of each
other have a half that differs in at most one bit, so looking up every value
in a small Hamming ball around each half finds them all; the complete distance
is checked on what the lookup returns. Linked fingerprints are then joined to
components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertrail.llm.text import kept_between_steps

SEED = 42
HALF = 32
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16
#: Fingerprints sharing a half from which on they are linked in stars, not pairs.
CROWD = 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over the shingles of a text's words, repeats included. A-Z
    count as lower case. A text of fewer words is one shingle; without words
    the fingerprint is 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with column fp in place of text: the fingerprint's 64 bits as a
    signed long."""
    others = [c for c in docs.columns if c not in ("text", "fp")]

    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(found.view(np.int64))], names=[*others, "fp"])

    return docs.select(*others, "text").mapInArrow(run, docs.select(*others).schema.add("fp", "long"))


def close_pairs(points: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b), a < b, between fingerprints that differ in at most two bits.
    ``points`` has one row (fp) per distinct fingerprint.

    All close pairs are returned, except where more than ``crowd`` fingerprints
    share a half, as in very large groups of near copies. What looks up such a
    half is linked in stars instead of pairs: each fingerprint goes to every
    value one bit away and to its own, and those that meet at a value (65 at
    most, all within two bits) link to the smallest one there. The links reach
    the same fingerprints either way.
    """
    low, high = F.col("fp").bitwiseAND((1 << HALF) - 1), F.shiftrightunsigned("fp", HALF)
    bits = [F.lit(0).cast("long"), *(F.lit(1 << k if k < 63 else -(1 << 63)).cast("long") for k in range(64))]
    table = points.select("fp", F.posexplode(F.array(low, high)).alias("half", "value"))
    probes = table.select(F.col("fp").alias("other"), "half", "value", F.explode(F.array(*bits[: HALF + 1])).alias("flip"))
    probes = probes.select("other", "half", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    sharing = Window.partitionBy("half", "value")
    table = table.select("*", (F.count(F.lit(1)).over(sharing) > crowd).alias("crowded"), F.min("fp").over(sharing).alias("first")).where("NOT crowded OR fp = first")
    near = (F.col("other") < F.col("fp")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= 2)
    met = kept_between_steps(table.join(probes, ["half", "value"]).where(F.col("crowded") | near).select("crowded", "fp", "other"))
    pairs = met.where("NOT crowded").select(F.col("other").alias("a"), F.col("fp").alias("b"))
    balls = met.where("crowded").select(F.col("other").alias("b")).distinct().select("b", F.explode(F.array(*bits)).alias("flip"))
    stars = balls.select(F.min("b").over(Window.partitionBy(F.col("b").bitwiseXOR(F.col("flip")))).alias("a"), "b").where("a < b")
    return pairs.union(stars).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b with a < b): the smallest
    id that links reach. Each round first hangs an id's larger neighbours, then
    its smaller ones, on the smallest it knows, until only stars are left."""

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))

    def mark(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = kept_between_steps(links)
    before = mark(edges)
    while before[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = both.join(smallest(both), "u").where("v > u").select(F.col("m").alias("v"), F.col("v").alias("u")).where("u <> v").distinct()
        low = smallest(large)
        small = large.join(low, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).union(low.select("m", "u")).where("a <> b").distinct()
        edges = kept_between_steps(small)
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(edges.select("a", "a").distinct())


def _grouped(marked: DataFrame) -> DataFrame:
    """``marked`` (doc_id, fp, ...) with group, the smallest fingerprint that
    links reach, and component_id, the smallest doc_id found there. Exact copies
    share a fingerprint and meet as one point."""
    points = kept_between_steps(marked.groupBy("fp").agg(F.min("doc_id").alias("_first")))
    reached = components(close_pairs(points.select("fp"))).withColumnRenamed("id", "fp")
    points = points.join(reached, "fp", "left").select("fp", "_first", F.coalesce("component", "fp").alias("group"))
    named = points.groupBy("group").agg(F.min("_first").alias("component_id"))
    return marked.join(points.join(named, "group").select("fp", "group", "component_id"), "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints link at two or fewer differing bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable over links, for every row of ``docs`` (doc_id, text).
    NULL and blank texts have fingerprint 0 and link like others. Rows that
    share a doc_id but not their text are grouped each by its own text.
    """
    grouped = _grouped(kept_between_steps(fingerprints(docs.select("doc_id", "text"), shingle)))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one row, one with the smallest id, of each group of
    near-duplicates. Repeated rows of a document count as copies."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    grouped = _grouped(kept_between_steps(fingerprints(docs.select("doc_id", "text", key.alias("_key")), shingle)))
    kept = grouped.groupBy("group").agg(F.min_by("_key", F.struct(F.col("doc_id").isNull(), "_key")).alias("_key")).select("_key")
    return docs.select(F.struct(*docs.columns).alias("row"), key.alias("_key")).join(kept, "_key").dropDuplicates(["_key"]).select("row.*")
