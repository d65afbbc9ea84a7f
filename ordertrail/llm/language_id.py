"""Language identification: multinomial naive Bayes over hashed character
n-grams.

Fitting counts n-grams per language into a fixed number of buckets, so the
model is one matrix of ``buckets x languages`` whatever the corpus size. It is
sent to the tasks, which score whole texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.text import id_remainder

UNDECIDED = "und"
#: Characters handled at once; a longer text is read in overlapping parts.
CHUNK = 400_000


def _chunks(texts: list[str], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Characters and the text each belongs to, in chunks of bounded size.
    Parts of a long text overlap so that no n-gram is lost or counted twice."""
    chars, owners, held = [], [], 0
    for i, text in enumerate(texts):
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        for start in range(0, max(len(points) - order + 1, 1), CHUNK):
            part = points[start : start + CHUNK + order - 1]
            chars.append(part)
            owners.append(np.full(len(part), i, np.int32))
            held += len(part)
            if held >= CHUNK:
                yield np.concatenate(chars), np.concatenate(owners)
                chars, owners, held = [], [], 0
    if held:
        yield np.concatenate(chars), np.concatenate(owners)


def _grams(chars: np.ndarray, owners: np.ndarray, order: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every n-gram of ``order`` characters."""
    n = len(chars) - order + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    mixed = np.zeros(n, np.uint32)
    for k in range(order):
        mixed = (mixed ^ chars[k : k + n]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    whole = owners[:n] == owners[order - 1 :]
    return (mixed[whole] % np.uint32(buckets)).astype(np.int64), owners[:n][whole]


@dataclass
class LanguageModel:
    """Log-probabilities per language and bucket, and log-priors."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray
    order: int

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability;
        'und' with 0 for texts without a letter, or if nothing was learned."""
        total = np.tile(self.log_prior, (len(texts), 1))
        if self.languages:
            for chars, owners in _chunks(texts, self.order):
                bucket, owner = _grams(chars, owners, self.order, self.log_prob.shape[1])
                for k, row in enumerate(self.log_prob):
                    total[:, k] += np.bincount(owner, weights=row[bucket], minlength=len(texts))
        has_letter = np.array([bool(self.languages) and any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.languages:
            return [UNDECIDED] * len(texts), np.zeros(len(texts))
        best = total.argmax(axis=1)
        posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if ok else UNDECIDED for b, ok in zip(best, has_letter)], np.where(has_letter, posterior, 0.0)


def fit_language_model(labelled: DataFrame, order: int = 3, buckets: int = 1 << 16, sample: int = 20_000) -> LanguageModel:
    """Fit on rows (text, lang) with a known language.

    About ``sample`` documents of each language are used, drawn by a hash of
    the text, so the fit costs the same for any corpus and rare languages are
    learned in a large one too; a language with fewer rows gives them all.
    Priors are the shares of all labelled rows. Ties between languages go to
    the one that sorts first.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    rows = {r["lang"]: r for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).collect()}
    # At least the first text is drawn, also where a language repeats a few.
    drawn = {name: max(int((1 << 30) * sample / r["n"]), r["first"] + 1) for name, r in rows.items() if r["n"] > sample}
    if drawn:
        limits = F.create_map(*[F.lit(x) for pair in drawn.items() for x in pair])
        known = known.where(place < F.coalesce(F.try_element_at(limits, F.col("lang")), F.lit(1 << 30)))

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            names = sorted(set(langs))
            code = np.array([names.index(x) for x in langs])
            for chars, owners in _chunks(batch.column("text").to_pylist(), order):
                bucket, owner = _grams(chars, owners, order, buckets)
                both = np.bincount(code[owner] * buckets + bucket, minlength=len(names) * buckets).reshape(len(names), buckets)
                for name, row in zip(names, both):
                    sums[name] = sums.get(name, 0) + row
        for name, row in sums.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "bucket": used, "n": row[used]})

    counts = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.ones((len(languages), buckets))
    prior = np.array([rows[name]["n"] for name in languages], float)
    for k, name in enumerate(languages):
        grams = counts[counts["lang"] == name]
        table[k, grams["bucket"]] += grams["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)), np.log(prior / prior.sum()), order)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, the predicted language, and score (0 to 1) in
    place of text.

    Only the text is read. NULL and empty texts and texts without a letter get
    'und' and 0; repeated rows are answered each; an empty table gives an empty
    result. Columns already called lang_pred or score are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def predict(batches):
        for batch in batches:
            pred, score = sent.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(pred, pa.string()), pa.array(score)], names=[*others, "lang_pred", "score"])

    return docs.select(*others, "text").mapInArrow(predict, docs.select(*others).schema.add("lang_pred", "string").add("score", "double"))


def document_languages(docs: DataFrame) -> DataFrame:
    """Language of every document. Documents whose id has crc32 remainder 2
    modulo 4 are held out: the model never learns from them."""
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = fit_language_model(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
