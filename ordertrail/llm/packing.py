"""Best-fit packing of tokenised documents into fixed-length sequences.

The plan is made on the length histogram, which has at most one entry per
length, not on documents: all pieces of one length are placed together, longest
first, into the fullest sequences that still have room. Pieces then take the
planned slots by joining on their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ordertrail.llm.text import kept_between_steps

CAPACITY = 4096
END = 1
#: Distinct words whose ids a task remembers.
REMEMBERED = 600_000
#: Pieces that one ranking task should see of a length.
RANKED_AT_ONCE = 50_000


class WordTokenizer:
    """Encodes a text word by word, each distinct word once. Right for
    tokenizers that ignore case, drop white space, never join words across it
    and part letters from punctuation."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        new = {w for w in words if w not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {"": b""}
            new = set(words)
        self._learn({w: self._parts(w) for w in new})
        return b"".join(map(self.known.__getitem__, words))

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        """A word of letters without its capital, and the punctuation behind
        it; any other word as it is. A capital dotted I becomes a letter and a
        mark, which belongs to what follows it."""
        letters = word.rstrip(punctuation)
        return (letters[0].lower() + letters[1:], word[len(letters) :]) if letters.isalpha() and "\u0130" not in letters else (word, "")

    def _learn(self, parts: dict[str, tuple[str, str]]) -> None:
        new = list({p for pair in parts.values() for p in pair if p not in self.known})
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[part] = array("I", found.ids).tobytes()
        for word, (letters, rest) in parts.items():
            self.known[word] = self.known[letters] + self.known[rest]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END) -> DataFrame:
    """Token pieces of every row of ``docs`` (doc_id, text): the ids of the
    text, then ``end_id``, cut only where a document exceeds ``capacity``.
    Returns doc_id, piece, start, length and ids_crc32. NULL and empty texts
    are one piece holding the end id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode = _tokenizer(definition.value).encode
        for batch in batches:
            rows: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = (encode(text) if text else b"") + end
                parts = [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
                for name, values in (("doc_id", repeat(doc_id, len(parts))), ("piece", range(len(parts))), ("start", range(0, len(ids) // 4, capacity)),
                                     ("length", (len(p) // 4 for p in parts)), ("ids_crc32", map(zlib.crc32, parts))):
                    rows[name].extend(values)
            arrays = [pa.array(rows["doc_id"], batch.schema.field("doc_id").type), pa.array(rows["piece"], pa.int32()), *(pa.array(rows[c], pa.int64()) for c in ("start", "length", "ids_crc32"))]
            yield pa.RecordBatch.from_arrays(arrays, names=list(rows))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Yields (length, first rank, end rank, pieces per sequence, first sequence,
    offset). Sequences with equal room lie in runs (first sequence, how many).
    Of a run with room r, each sequence takes r // length pieces in a row, as
    best-fit would do one by one. The plan's size depends on the number of
    lengths, not on the number of pieces.
    """
    runs: dict[int, list[tuple[int, int]]] = {}
    created = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        for room in [*sorted(r for r in runs if r >= length), capacity]:
            each = room // length
            while left and (runs.get(room) or room == capacity):
                if runs.get(room):
                    first, count = runs[room].pop()
                else:
                    first, count = created, -(-left // each)
                    created += count
                full = min(count, left // each)
                if full < count:
                    last = left - full * each if full * each < left else 0
                    unused = count - full - (last > 0)
                    if unused:
                        runs.setdefault(room, []).append((first + full + (last > 0), unused))
                else:
                    last = 0
                for start, number, per in ((first, full, each), (first + full, int(last > 0), last)):
                    if number:
                        yield length, rank, rank + number * per, per, start, capacity - room
                        rank += number * per
                        left -= number * per
                        if room > per * length:
                            runs.setdefault(room - per * length, []).append((start, number))
            if not left:
                break
            runs.pop(room, None)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to ``pieces`` (doc_id, piece, length, ...).

    Pieces of one length are ranked in parts drawn by a hash of the document,
    so that a length held by very many pieces is ranked by many tasks. Equal
    rows get different slots. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    parts = max(1, -(-pieces.count() // RANKED_AT_ONCE))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    counts = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_within", F.row_number().over(within) - 1).join(starts, ["length", "_part"]).withColumn("_rank", F.col("_start") + F.col("_within"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(list(plan_slots(histogram, capacity)), "_length long, _from long, _to long, _each long, _first long, _offset long")
    slot = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    nth = F.col("_rank") - F.col("_from")
    return ranked.join(F.broadcast(plan), slot).select(
        *[F.col(c) for c in pieces.columns],
        (F.col("_first") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).cast("long").alias("offset"))


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document's pieces with their place in the packed sequences."""
    return pack(kept_between_steps(tokenised_pieces(docs, tokenizer_file)))
