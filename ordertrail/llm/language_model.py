"""Language-model scoring with a weighted backoff automaton.

The model is a smoothed trigram model over the whole training text. As an
automaton it has a state per pair of words, a state per word and an empty one.
A state's arcs carry the probabilities of words seen after it. Its failure arc
leads from two words to the last of them, and from there to the empty state,
whose arcs are the single-word probabilities.

The automaton grows with the corpus and is never held in one place. Documents
are dealt into blocks. Each block asks for the counts of the words, pairs
and triples that occur in it, shards of the count table add up what all blocks report and
answer, and each block then builds the part of the automaton that its own texts
can reach and walks them through it.

Letting every block write to every shard would take a number of messages that
grows with the square of the corpus. So reports travel in hops: each hop splits
the key range of a node among at most ``FANOUT`` others, which add up what they
receive before they pass it on, and answers return the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.text import id_remainder

#: Bytes of text that one task scores together.
BLOCK_BYTES = 16_000_000
#: Nodes that a node writes to in one hop, at most.
FANOUT = 2048
#: Weight of the next shorter context against the counts of a state of one and of two words.
SMOOTHING = {2: 300.0, 3: 10.0}
ORDERS = (1, 2, 3)
#: Pairs and triples have keys of 56 bits: among 10^13 different ones, one in 7,000 shares its key.
KEY_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
END = b""


@dataclass
class Block:
    """Tokens of a block's documents as places in its sorted word keys.
    ``starts`` marks the first token of each text."""

    words: np.ndarray
    tokens: np.ndarray
    starts: np.ndarray
    owner: np.ndarray
    training: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, held_out: np.ndarray) -> Block:
        vocabulary = {END: 0}
        parts = []
        for chunk in texts.chunks:
            for value in chunk:
                found = (value.as_py() or "").encode().lower().split()
                found.append(END)
                for word in found:
                    if word not in vocabulary:
                        vocabulary[word] = len(vocabulary)
                parts.append(np.fromiter(map(vocabulary.__getitem__, found), np.int32, len(found)))
        keys = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary))
        order = np.argsort(keys)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        lengths = np.array([len(p) for p in parts])
        tokens = place[np.concatenate(parts)]
        owner = np.repeat(np.arange(len(parts)), lengths)
        return cls(keys[order], tokens, np.diff(owner, prepend=-1) > 0, owner, np.repeat(~held_out, lengths))

    def sequences(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Sorted keys of the words, pairs and triples, and each token's place
        among them. A text begins in the state of a text's end, so the keys
        don't depend on the order of the texts."""
        found, last = {1: (self.words, self.tokens)}, self.words[self.tokens]
        for order in ORDERS[1:]:
            state = np.roll(last, 1)
            state[self.starts] = xxhash.xxh64_intdigest(END)
            keys = (state ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
            keys = (keys ^ (keys >> np.uint64(32))) + self.words[self.tokens]
            keys *= np.uint64(0xFF51AFD7ED558CCD)
            last = (keys ^ (keys >> np.uint64(33))) & KEY_BITS
            found[order] = np.unique(last, return_inverse=True)
        return found

    def counted(self, order: int) -> np.ndarray:
        """Tokens that count in training. No triple reaches over a text's start."""
        return self.training if order < 3 else self.training & ~self.starts


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed with equal bytes of all numbers side by side, as the high
    ones are mostly zero."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


@dataclass(frozen=True)
class Route:
    """Ways between ``fanout ** hops`` nodes. A node's number has one digit per
    hop. Hop by hop, counts move to the node whose digit names their part of the
    key range, so that in the end each node holds one part of all counts."""

    fanout: int
    hops: int

    @classmethod
    def between(cls, nodes: int, most: int) -> Route:
        hops = 1
        while most**hops < nodes:
            hops += 1
        fanout = max(1, int(nodes ** (1 / hops)))
        while fanout**hops < nodes:
            fanout += 1
        return cls(fanout, hops)

    def send(self, node: int, hop: int, counts: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        """Messages with a node's sorted keys and their counts, by length of
        the word sequences, to the nodes of the next hop."""
        width = np.uint64(min((1 << 64) // self.fanout**self.hops + 1, (1 << 64) - 1) * self.fanout ** (self.hops - 1 - hop))
        unit = self.fanout**hop
        first = node - node // unit % self.fanout * unit
        sent: dict[str, list] = {"node": [], "sender": [], "words": [], "keys": [], "counts": []}
        for order, (keys, count) in counts.items():
            cuts = np.searchsorted(keys // width % np.uint64(self.fanout), np.arange(self.fanout + 1, dtype=np.uint64))
            for digit in range(self.fanout):
                own = slice(cuts[digit], cuts[digit + 1])
                for column, value in zip(sent.values(), (first + digit * unit, node, order, _pack(np.diff(keys[own], prepend=np.uint64(0))), _pack(count[own]))):
                    column.append(value)
        return pa.table(sent)


REPORT = "node long, sender long, words long, keys binary, counts binary"
ANSWER = "node long, sender long, words long, totals binary, tokens long, distinct long"


class Inbox:
    """What a node received in one hop, added up by key."""

    def __init__(self, reports: pa.Table):
        self.node = reports["node"][0].as_py()
        self.counts, self._letters = {}, []
        rows = reports.to_pylist()
        for order in ORDERS:
            own = [r for r in rows if r["words"] == order]
            keys = [np.cumsum(_unpack(r["keys"]), dtype=np.uint64) for r in own]
            merged, at = np.unique(np.concatenate(keys), return_inverse=True)
            sums = np.bincount(at, weights=np.concatenate([_unpack(r["counts"]) for r in own]), minlength=len(merged))
            self.counts[order] = merged, sums.astype(np.uint64)
            self._letters += [(order, r["sender"], places) for r, places in zip(own, np.split(at, np.cumsum([len(k) for k in keys])[:-1]))]

    def answer(self, totals: dict[int, tuple[np.ndarray, int, int]]) -> pa.Table:
        """Tell every sender the totals of its keys, and the tokens and
        distinct keys of this node's whole range."""
        rows = [(sender, self.node, order, _pack(totals[order][0][places]), *totals[order][1:]) for order, sender, places in self._letters]
        return pa.table(dict(zip(("node", "sender", "words", "totals", "tokens", "distinct"), map(list, zip(*rows)))))


def _add_up(reports: pa.Table) -> pa.Table:
    """Last hop: the sums cover all blocks."""
    inbox = Inbox(reports)
    return inbox.answer({order: (sums, int(sums.sum()), int((sums > 0).sum())) for order, (_, sums) in inbox.counts.items()})


def _received(answers: pa.Table) -> dict[int, tuple[np.ndarray, int, int]]:
    """Totals in the order of the keys that were sent, with the tokens and
    distinct keys of the whole range."""
    rows = sorted(answers.to_pylist(), key=lambda r: r["sender"])
    return {order: (np.concatenate([_unpack(r["totals"]) for r in rows if r["words"] == order]),
                    *(sum(r[c] for r in rows if r["words"] == order) for c in ("tokens", "distinct"))) for order in ORDERS}


def _totals(reports: DataFrame, route: Route, hop: int = 1) -> DataFrame:
    """Answers to the reports that arrive after ``hop`` hops."""
    if hop == route.hops:
        return reports.groupBy("node").applyInArrow(_add_up, ANSWER)

    def pass_on(received: pa.Table) -> pa.Table:
        inbox = Inbox(received)
        return route.send(inbox.node, hop, inbox.counts)

    def pass_back(received: pa.Table, answers: pa.Table) -> pa.Table:
        return Inbox(received).answer(_received(answers))

    answers = _totals(reports.groupBy("node").applyInArrow(pass_on, REPORT), route, hop + 1)
    return reports.groupBy("node").cogroup(answers.groupBy("node")).applyInArrow(pass_back, ANSWER)


@dataclass
class BackoffAutomaton:
    """The part of the automaton that a block's texts can reach. ``seen`` holds,
    by length, the training count of each word sequence: of the arc that its
    last word takes, and of the state that it leads to."""

    seen: dict[int, np.ndarray]
    single: np.ndarray

    def walk(self, block: Block, places: dict[int, np.ndarray]) -> np.ndarray:
        """log10 weight of every step of one pass from left to right. The state
        after a token is known from the last two words, so all steps resolve
        at once."""
        weight = self.single[block.tokens]
        for order in ORDERS[1:]:
            smooth, state = SMOOTHING[order], np.roll(self.seen[order - 1][places[order - 1]], 1)
            arc, failure = self.seen[order][places[order]], np.log10(smooth / (state + smooth))
            step = np.where(arc > 0, np.log10((arc + smooth * 10**weight) / (state + smooth)), failure + weight)
            weight = step if order < 3 else np.where(block.starts, weight, step)
        return weight


def _score(texts: pa.Table, answers: pa.Table) -> pa.Table:
    held_out = texts["held_out"].to_numpy()
    block, totals = Block.of(texts["text"], held_out), _received(answers)
    _, tokens, distinct = totals[1]
    seen = {order: found[0].astype(float) for order, found in totals.items()}
    automaton = BackoffAutomaton(seen, np.log10((seen[1] + 1) / (tokens + distinct + 1)))
    places = {order: at for order, (_, at) in block.sequences().items()}

    def summed(weights: np.ndarray) -> np.ndarray:
        return np.bincount(block.owner, weights=weights, minlength=len(held_out))

    return pa.table({
        "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": np.bincount(block.owner, minlength=len(held_out)),
        "n_known": summed(seen[1][block.tokens] > 0).astype(np.int64), "train_tokens": np.full(len(held_out), tokens),
        "base_score": summed(automaton.single[block.tokens]), "score": summed(automaton.walk(block, places))})


def _report(route: Route, texts: pa.Table) -> pa.Table:
    """A block's training counts of all word sequences that occur in it."""
    block = Block.of(texts["text"], texts["held_out"].to_numpy())
    counts = {order: (keys, np.bincount(at[block.counted(order)], minlength=len(keys))) for order, (keys, at) in block.sequences().items()}
    return route.send(texts["node"][0].as_py(), 0, counts)


def score_documents(docs: DataFrame, held_out: F.Column, block_bytes: int = BLOCK_BYTES, fanout: int = FANOUT) -> DataFrame:
    """log10 probability of every row's text under a model of the other texts.

    ``docs`` has doc_id and text; the model learns from rows where ``held_out``
    is false. A text's tokens are its words, with A-Z in lower case, and one
    end. NULL and blank texts are an end alone; repeated rows are scored and
    learned from each; an empty table gives an empty result.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (single words only) and score (the automaton's).
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    route = Route.between(size // block_bytes + 1, fanout)
    blocks = route.fanout**route.hops
    dealt = docs.select("doc_id", "text", held_out.alias("held_out"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("node"))

    def report(texts: pa.Table) -> pa.Table:
        return _report(route, texts)

    reports = dealt.groupBy("node").applyInArrow(report, REPORT)
    answers = _totals(reports, route)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("node").cogroup(answers.groupBy("node")).applyInArrow(
        _score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(docs: DataFrame) -> DataFrame:
    """Scores of all documents. Those whose id has crc32 remainder 2 modulo 7
    are held out of training."""
    return score_documents(docs, id_remainder(F.col("doc_id"), 7) == 2)
