"""Merkle manifest of a dataset.

Every row is hashed to a leaf. The leaves of each group (a language, say) form
a tree in order of their ids, and the groups' roots form one tree on top. A
parent keeps a copy of its hash state from before each child. To check a
received row, its path is folded upwards: the state before the row's slot
resumes with the received digest, so that only siblings to its right are
hashed again.

A tree is cut into blocks of neighbouring nodes, a few levels high, each the
subtree of one task. Blocks give the nodes of the next tier, until one node is
left; then the siblings above each block are handed down again, tier by tier.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertrail.llm.text import kept_between_steps

#: Children of a parent, and levels of a block.
ARITY, HEIGHT = 2, 12
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
RECEIVED = "received_"
PATH = "array<struct<left:string,right:string>>"
PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def levels_of(nodes: int) -> int:
    """Levels between that many nodes and their root."""
    levels = 0
    while ARITY**levels < nodes:
        levels += 1
    return levels


class HashTree:
    """A block's subtree of hex digests, with the hash state before every child."""

    def __init__(self, digests: list[bytes], levels: int):
        self.nodes, self.states = [digests], []
        for _ in range(levels):
            parents, states = [], []
            for start in range(0, len(self.nodes[-1]), ARITY):
                state = sha256()
                for child in self.nodes[-1][start : start + ARITY]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.nodes.append(parents)
            self.states.append(states)

    @property
    def root(self) -> bytes:
        return self.nodes[-1][0]

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """What stands left and right of a leaf's path, level by level."""
        found = []
        for nodes in self.nodes[:-1]:
            start = place - place % ARITY
            found.append((b"".join(nodes[start:place]), b"".join(nodes[place + 1 : start + ARITY])))
            place //= ARITY
        return found

    def fold(self, place: int, digest: bytes) -> bytes:
        """The root with another digest in a leaf's place."""
        for nodes, states in zip(self.nodes, self.states):
            state = states[place].copy()
            state.update(digest)
            state.update(b"".join(nodes[place + 1 : place - place % ARITY + ARITY]))
            digest, place = state.hexdigest().encode(), place // ARITY
        return digest


def _tree(rows: pa.Table, height: int) -> tuple[pa.Table, HashTree]:
    rows = rows.sort_by("place")
    return rows, HashTree([d.encode() for d in rows["digest"].to_pylist()], min(levels_of(rows["total"][0].as_py()), height))


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / ARITY**height).cast("long"))


def _next_tier(nodes: DataFrame, height: int) -> DataFrame:
    """The root of every block of ``nodes`` as a node of its own."""

    def climb(rows: pa.Table) -> pa.Table:
        rows, tree = _tree(rows, height)
        total = -(-rows["total"][0].as_py() // ARITY**height)
        return pa.table({"grp": rows["grp"][:1], "place": rows["block"][:1], "total": [total], "digest": [tree.root.decode()]})

    return kept_between_steps(_blocks(nodes, height).groupBy("grp", "block").applyInArrow(climb, "grp string, place long, total long, digest string"))


def _paths(nodes: DataFrame, height: int) -> DataFrame:
    """(grp, place, path, root) for nodes (grp, place, total, digest): each
    node's siblings up to its group's root, and that root."""
    if (nodes.agg(F.max("total")).first()[0] or 1) == 1:
        return nodes.select("grp", "place", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    above = _paths(_next_tier(nodes, height), height)

    def hand_down(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, tree = _tree(rows, height)
        rest = above["path"][0].as_py()
        paths = [[*({"left": a.decode(), "right": b.decode()} for a, b in tree.siblings(k)), *rest] for k in range(len(rows))]
        return pa.table({"grp": rows["grp"], "place": rows["place"], "path": pa.array(paths, PATH_TYPE), "root": [above["root"][0].as_py()] * len(rows)})

    blocks = _blocks(nodes, height).groupBy("grp", "block")
    return blocks.cogroup(above.groupBy("grp", "place")).applyInArrow(hand_down, f"grp string, place long, path {PATH}, root string")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their place in the group, by id, and the group's size.

    Rows are sorted into stored ranges first. A row's place is then its distance
    from the first row of its group in the range, plus what earlier ranges hold."""
    order = ["grp", "doc_id", "digest"]
    ranges = kept_between_steps(leaves.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("at", F.monotonically_increasing_id())
    part = F.spark_partition_id()
    sizes = ranges.groupBy("grp", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("grp")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("grp", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(group).alias("total"))
    return ranges.withColumn("part", part).join(starts, ["grp", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "shift", "part")


def row_digest(values: list[Column]) -> Column:
    """sha256 of a row: each value as its length in bytes, a colon and its
    text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def verify_manifest(docs: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Manifest of ``docs``, and whether what was received agrees with it.

    Leaves hash doc_id, source, lang, n_chars and text. Where ``docs`` has a
    column named ``received_`` and one of these, it holds what a copy of the
    dataset has there; columns without one count as received unchanged.

    Returns, for every row, doc_id, leaf, subroot (of its language), root,
    proof_sha256 (digest of all siblings on the way up), folded_root (from the
    received row) and verified, true if both roots agree. Rows without an id or
    language come first; rows of equal id are ordered by their digest, and each
    repeated row is a leaf. An empty table gives an empty result. ``height`` is
    how many levels one task hashes at a time, and changes no result.
    """
    received = {c: docs[RECEIVED + c] for c in COLUMNS if RECEIVED + c in docs.columns}
    same = F.lit(True)
    for c, value in received.items():
        same = same & value.eqNullSafe(docs[c])
    group = F.coalesce(F.concat(F.lit("="), docs["lang"]), F.lit(""))
    leaves = docs.select(group.alias("grp"), "doc_id", row_digest([docs[c] for c in COLUMNS]).alias("digest"),
                         F.when(~same, row_digest([received.get(c, docs[c]) for c in COLUMNS])).alias("received"))
    nodes = kept_between_steps(_placed(kept_between_steps(leaves)))
    blocks = _next_tier(nodes.select("grp", "place", "total", "digest"), height)
    within = kept_between_steps(_paths(blocks, height))

    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    groups = within.where("place = 0").select(F.col("grp").alias("name"), F.col("root").alias("digest"))
    ranked = groups.select("name", "digest", F.lit("").alias("grp"), (F.row_number().over(Window.orderBy("name")) - 1).cast("long").alias("place"), F.count(F.lit(1)).over(everything).alias("total"))
    ranked = kept_between_steps(ranked)
    top = _paths(ranked.drop("name"), height).select("place", F.col("path").alias("rest"), F.col("root").alias("top"))
    tops = ranked.select("name", "place").join(top, "place").select(F.col("name").alias("grp"), "rest", "top")
    above = within.join(tops, "grp").select("grp", "place", F.concat("path", "rest").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root"))

    def check(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, tree = _tree(rows, height)
        path, subroot, root = (above[c][0].as_py() for c in ("path", "subroot", "root"))
        beyond = "".join(s["left"] + s["right"] for s in path).encode()
        # The states before this block's slots are kept for all its leaves.
        slots = [(sha256(s["left"].encode()), s["right"].encode()) for s in path]
        proofs, folded = [], []
        for place, (digest, other) in enumerate(zip(tree.nodes[0], rows["received"].to_pylist())):
            proofs.append(sha256(b"".join(a + b for a, b in tree.siblings(place)) + beyond).hexdigest())
            digest = tree.fold(place, other.encode() if other else digest)
            for before, right in slots:
                state = before.copy()
                state.update(digest)
                state.update(right)
                digest = state.hexdigest().encode()
            folded.append(digest.decode())
        n = len(rows)
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": [subroot] * n, "root": [root] * n,
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _blocks(nodes, height).groupBy("grp", "block").cogroup(above.groupBy("grp", "place")).applyInArrow(
        check, f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
