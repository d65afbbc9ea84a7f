"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents: words and word stems that
stand in far more toxic documents than clean ones, weighted by their log-odds.
Phrases around such terms that clean documents also use are exceptions and
weigh nothing. One Aho-Corasick automaton holds both and finds the longest
entry at each word. Texts are folded first, so that look-alike letters, digits
in place of letters and invisible characters hide nothing. The summed weights
and their share of the text's length give the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.text import id_remainder, kept_between_steps

#: Cyrillic and Greek letters, and digits, that pass for Latin letters.
LOOKALIKES = dict(zip("абвеікморстухѕјһԁԛԝαεικνορτυχ" + "013457", "abbeikmopctyxsjhdqwaeiknoptux" + "oieast"))
SIGN = re.compile(r"[@$](?=[^\W\d_])")
#: Characters of the shortest and the longest stem.
STEMS = range(4, 10)
#: Log-odds from which on a term is toxic.
LEAST_WEIGHT = 1.0


class _Folding(dict):
    """Plain form of a lower-case character, worked out when first met: a
    letter, nothing for marks and invisible characters, else a space."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()
        plain = "".join(LOOKALIKES.get(c, c) for c in char)
        if unicodedata.category(chr(code)) in ("Mn", "Cf"):
            plain = ""
        elif not plain.isalpha():
            plain = " "
        self[code] = plain
        return plain


_folding = _Folding()


def fold(text: str | None) -> str:
    """The words of a text in plain letters, each between spaces of its own."""
    text = SIGN.sub(lambda m: "a" if m.group() == "@" else "s", unicodedata.normalize("NFC", text or "").lower())
    return "".join(f" {word} " for word in text.translate(_folding).split())


def _terms(folded: str) -> set[str]:
    """Whole words of at least four letters, and the stems of longer ones. All
    start with a space; whole words also end with one."""
    words = {w for w in folded.split() if len(w) >= STEMS[0]}
    return {f" {w} " for w in words} | {" " + w[:k] for w in words for k in STEMS if k < len(w)}


@dataclass
class Lexicon:
    """Weights of terms, phrases that are exceptions, and how total and
    relative weight turn into a probability."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: np.ndarray | None = None

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return self.weights, self.exceptions, self.curve

    def __setstate__(self, state):
        self.weights, self.exceptions, self.curve = state
        self._automaton = None

    def matches(self, folded: str) -> Iterator[tuple[int, str, float]]:
        """(start, term, weight) of the longest entry at each place, exceptions
        left out."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in {**self.weights, **dict.fromkeys(self.exceptions, 0.0)}.items():
                self._automaton.add_word(term, (term, weight))
            self._automaton.make_automaton()
        if len(self._automaton):
            for end, (term, weight) in self._automaton.iter_long(folded):
                if weight:
                    yield end - len(term) + 1, term, weight

    def measure(self, text: str | None) -> tuple[float, int, list[str]]:
        """Summed weight, number of words and distinct terms of a text."""
        folded = fold(text)
        found = [(term, weight) for _, term, weight in self.matches(folded)]
        return sum(w for _, w in found), folded.count("  ") + 1, sorted({t.strip() for t, _ in found})

    def score(self, total: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Probability that texts are toxic; 0 if no toxic text was learned from."""
        if self.curve is None:
            return np.zeros(len(total))
        return 1 / (1 + np.exp(-_inputs(total, words) @ self.curve))


def _inputs(total: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.log1p(100 * total / (words + 10))])


def _counted(sample: DataFrame, terms_of) -> DataFrame:
    """(term, toxic, clean): documents of the sample by label, for every term
    that ``terms_of(text)`` yields."""

    def count(batches: Iterable[pa.RecordBatch]):
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found[toxic].update(set(terms_of(text)))
        terms = list(found[0] | found[1])
        for start in range(0, len(terms), 50_000):
            part = terms[start : start + 50_000]
            yield pa.RecordBatch.from_pydict({"term": part, "toxic": [found[1][t] for t in part], "clean": [found[0][t] for t in part]})

    return sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _phrases(lexicon: Lexicon, text: str) -> Iterator[str]:
    """The word at each match, alone and with the word before or behind it."""
    folded = fold(text)
    for start, _, _ in lexicon.matches(folded):
        end = folded.index(" ", start + 1) + 1
        yield folded[start:end]
        before, behind = folded.rfind(" ", 0, max(start - 1, 0)), folded.find(" ", end + 1)
        if start:
            yield folded[before:end]
        if behind > 0:
            yield folded[start : behind + 1]


def fit_lexicon(docs: DataFrame, labels: DataFrame, sample: int = 5_000, least_documents: int = 3, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    About ``sample`` labelled documents of each kind are used, drawn by a hash
    of the id, so fitting costs the same for any corpus. Copies of a text count
    once, a document with several labels is toxic if one says so. Terms and
    exceptions need ``least_documents`` documents; ``exceptions`` adds phrases of
    one's own.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return Lexicon({})
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    share = F.when(F.col("toxic") == 1, sample / sizes[1]).otherwise(sample / max(sizes.get(0, 0), 1))
    drawn = F.broadcast(known.where(place < share * (1 << 30)))
    texts = kept_between_steps(docs.select("doc_id", "text").join(drawn, "doc_id").groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.max("toxic").alias("toxic")))
    used = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not used.get(1):
        return Lexicon({})
    ratio = used[1] / max(used.get(0, 0), 1)
    weight = F.log((F.col("toxic") + 1) / (F.col("clean") * ratio + 1))
    weighed = _counted(texts, lambda text: _terms(fold(text))).where(F.col("toxic") >= least_documents).select("term", weight.alias("weight"))
    lexicon = Lexicon({r["term"]: r["weight"] for r in weighed.where(F.col("weight") >= LEAST_WEIGHT).collect()})
    harmless = _counted(texts, lambda text: _phrases(lexicon, text)).where((F.col("clean") >= least_documents) & (weight < LEAST_WEIGHT))
    lexicon = Lexicon(lexicon.weights, sorted({*(r["term"] for r in harmless.collect()), *map(fold, exceptions)}))

    def measure(batches):
        for batch in batches:
            total, words, _ = zip(*map(lexicon.measure, batch.column("text").to_pylist())) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(total, pa.float64()), pa.array(words, pa.int64())], names=["toxic", "total", "words"])

    seen = texts.mapInArrow(measure, "toxic int, total double, words long").toPandas().sort_values(["toxic", "total", "words"])
    inputs, toxic = _inputs(seen["total"].to_numpy(), seen["words"].to_numpy()), seen["toxic"].to_numpy()
    counts = np.where(toxic == 1, sizes[1] / used[1], sizes.get(0, 0) / max(used.get(0, 0), 1))
    return Lexicon(lexicon.weights, lexicon.exceptions, _logistic(inputs, toxic, counts / counts.mean()))


def _logistic(inputs: np.ndarray, toxic: np.ndarray, counts: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    curve = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ curve))
        bend = (inputs * (counts * p * (1 - p))[:, None]).T @ inputs + ridge * np.eye(len(curve))
        step = np.linalg.solve(bend, inputs.T @ (counts * (toxic - p)) - ridge * curve)
        curve += step
        if np.abs(step).max() < 1e-9:
            break
    return curve


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score (0 to 1, higher is more likely toxic) and terms (the
    lexicon's words and stems found) for every row of ``docs`` (doc_id, text).

    NULL and empty texts are scored as texts without terms; repeated rows are
    scored each; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches):
        for batch in batches:
            total, words, terms = zip(*map(sent.value.measure, batch.column("text").to_pylist())) if batch.num_rows else ((), (), ())
            score = sent.value.score(np.array(total, float), np.array(words, float))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64()), pa.array(terms, pa.list_(pa.string()))], names=["doc_id", "score", "terms"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double, terms array<string>")


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every document. Labels of documents whose id has
    crc32 remainder 0 modulo 5 are held out of learning."""

    def held_out(df: DataFrame) -> Column:
        return id_remainder(df["doc_id"], 5) == 0

    scored = score_toxicity(docs, fit_lexicon(docs, labels.where(~held_out(labels))))
    return scored.select("doc_id", held_out(scored).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")
