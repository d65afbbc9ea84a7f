"""Exact top-k search by inner product, with columnar branch-and-bound.

Vectors lie in blocks, one row per dimension. A search adds up scores a few
dimensions at a time. The remaining dimensions can add at most the product of
the remaining lengths of both vectors (Cauchy-Schwarz). Before the last steps
each query completes its most promising candidates, which gives a score that
its k best surely reach. Pairs of query and candidate that cannot reach it any
more are dropped, and only the others are added up to the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertrail.llm.text import kept_between_steps

#: Vectors in a block of candidates and of queries, and dimensions in a step.
CANDIDATES, QUERIES, STEP = 8192, 256, 16
#: Integers up to here are exact as doubles.
EXACT = 1 << 53


def usable(vector: Column) -> Column:
    """True for vectors without NULL, NaN or infinite components."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(good, F.lit(False))


def _blocks(vectors: DataFrame, size: int, scale: int, name: str) -> DataFrame:
    """Vectors as blocks: ids, and the values floor(scale * x) by dimension."""
    number = vectors.count() // size + 1

    def fill(table: pa.Table) -> pa.Table:
        rows = table[1].to_pylist()
        width = max(map(len, rows))
        values = np.zeros((width, len(rows)))
        for k, row in enumerate(rows):
            values[: len(row), k] = row
        return pa.table({name: [table["_block"][0].as_py()], f"{name}_ids": [table[0].to_numpy().astype("<i8").tobytes()], f"{name}_values": [np.floor(scale * values).tobytes()]})

    dealt = vectors.withColumn("_block", F.pmod(F.xxhash64(vectors.columns[0]), F.lit(number)))
    return dealt.groupBy("_block").applyInArrow(fill, f"{name} long, {name}_ids binary, {name}_values binary")


def _left(vectors: np.ndarray) -> np.ndarray:
    """Length of every vector from each dimension on."""
    return np.sqrt(np.vstack([np.cumsum((vectors * vectors)[::-1], axis=0)[::-1], np.zeros(vectors.shape[1])]))


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest score of each row, -inf where there are fewer."""
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)


def surviving_pairs(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, score) of pairs among which are each query's k best.
    ``own`` marks pairs that do not count."""
    width, start = len(queries), 0
    query_left, left = _left(queries), _left(candidates)
    scores = np.where(own, -np.inf, 0.0)
    # Bounds say nothing while most of the length is still to come.
    while start < width and 3 * start < 2 * width:
        scores += queries[start : start + STEP].T @ candidates[start : start + STEP]
        start = min(start + STEP, width)
    few = min(4 * k, scores.shape[1])
    promising = np.argpartition(-scores, few - 1, axis=1)[:, :few]
    complete = np.take_along_axis(scores, promising, axis=1) + np.einsum("dq,dqc->qc", queries[start:], candidates[start:][:, promising])
    floor = _best(complete, k)

    def able(scores: np.ndarray, query_left: np.ndarray, left: np.ndarray, floor: np.ndarray) -> np.ndarray:
        return (scores + query_left * left * (1 + 1e-9) + 1e-6 >= floor) & (scores > -np.inf)

    query, candidate = np.nonzero(able(scores, query_left[start][:, None], left[start], floor[:, None]))
    scores = scores[query, candidate]
    while start < width:
        end = min(start + STEP, width)
        for d in range(start, end):
            scores += queries[d, query] * candidates[d, candidate]
        start = end
        kept = able(scores, query_left[start, query], left[start, candidate], floor[query])
        query, candidate, scores = query[kept], candidate[kept], scores[kept]
    return query, candidate, scores


def search_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, candidate id, score) of each query's k best candidates in a
    block, ties to the smaller id. Both arrays have one row per dimension; a
    query's own id is no candidate."""
    width = max(len(queries), len(candidates))
    queries, candidates = (np.pad(x, ((0, width - len(x)), (0, 0))) for x in (queries, candidates))
    own = query_ids[:, None] == ids
    if np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(width, 1) < EXACT:
        query, candidate, scores = surviving_pairs(queries, candidates, own, k)
    else:
        queries, candidates = (np.array([[int(v) for v in row] for row in x], object).reshape(x.shape) for x in (queries, candidates))
        query, candidate = np.nonzero(~own)
        scores = np.clip(queries.T @ candidates, -(1 << 63), (1 << 63) - 1)[query, candidate]
    order = np.lexsort((ids[candidate], -scores, query))
    query, candidate, scores = query[order], candidate[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return [(int(query_ids[q]), int(ids[c]), int(x)) for q, c, x in zip(query[rank < k], candidate[rank < k], scores[rank < k])]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` highest-scoring vectors: query_id, rank, vec_id, score.

    Both inputs are (id, vector). Components count as floor(scale * x), so
    scores are exact integers; ties go to the smaller id. A vector with the
    query's id is left out. Unusable vectors (see ``usable``) take no part;
    missing components of shorter vectors count as 0; scores beyond a long are
    taken as the largest or smallest long. Queries meet candidates
    block by block, and only each block's k best go on.
    """
    sides = []
    for df, size, name in ((queries, QUERIES, "q"), (vectors, CANDIDATES, "c")):
        sides.append(_blocks(df.where(usable(F.col(df.columns[1]))), size, scale, name))

    def search(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                q, c = (np.frombuffer(row[f"{n}_ids"], "<i8") for n in "qc")
                found += search_block(np.frombuffer(row["q_values"]).reshape(-1, len(q)), q, np.frombuffer(row["c_values"]).reshape(-1, len(c)), c, k)
            query_id, vec_id, score = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (query_id, vec_id, score)], names=["query_id", "vec_id", "score"])

    query_blocks, candidate_blocks = map(kept_between_steps, sides)
    numbers = candidate_blocks.agg(F.max("c").alias("last")).where("last IS NOT NULL")
    # Every query block goes to every candidate block: queries are few, so they travel.
    sent = query_blocks.crossJoin(F.broadcast(numbers)).withColumn("c", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).drop("last")
    pairs = candidate_blocks.join(sent, "c")
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame, every: int = 50) -> DataFrame:
    """The five best matches of every embedding whose vec_id is divisible by
    ``every``, among all others."""
    vectors = embeddings.select("vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0))
