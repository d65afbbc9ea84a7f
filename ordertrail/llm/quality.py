"""Quality filtering with adaptive thresholds.

Fixed cutoffs treat a legal archive and a chat log alike. Here every language
and source gets its own limits, read from quantile sketches (KLL) of each
measure. Sketches merge, so they are built map-side in one pass, and the same
sketches give the limits of a whole language for sources with few documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.text import WORD, kept_between_steps, let, words_of

#: Measure: (sides on which it can be too far out, least distance from the median that counts).
MEASURES = {
    "word_length": ("both", 2.0),
    "symbol_share": ("high", 0.05),
    "dup_line_share": ("high", 0.4),
    "repeat_share": ("high", 0.25),
}


def _repeated_words(words: Column) -> Column:
    """Words covered by 3-word windows that occur at least twice."""

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)))

    def covered(ranked: Column) -> Column:
        def twice(x: Column, k: Column) -> Column:
            return x["h"].eqNullSafe(F.get(ranked, k - 1)["h"]) | x["h"].eqNullSafe(F.get(ranked, k + 1)["h"])

        return F.size(F.array_distinct(F.flatten(F.transform(F.filter(ranked, twice), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def count(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ranked, covered))

    return F.when(F.size(words) < 3, 0).otherwise(let(windows(words), count))


def measure_text(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the base counts of every row of ``docs``:
    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words. NULL texts
    count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    by_words = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    counted = docs.select(
        "doc_id", "lang", "source", by_words.alias("_by_words"), F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(F.split(text, "\n")).alias("n_lines"))
    return counted.select("doc_id", "lang", "source", "_by_words.*", "n_symbols", "n_dup_lines", "n_lines")


def adaptive_limits(measured: DataFrame, spread: float, least_documents: int) -> DataFrame:
    """Low and high limit of each measure per language and source.

    A limit lies ``spread`` times as far from the median as the quartile on its
    side does, and at least the measure's own least distance. Junk moves a
    quartile only once it is a quarter of all documents. Where a source's median
    is within its language's limits, these also bound how far the source's own
    spread can carry; other sources, such as code among prose, are of a kind of
    their own. Sources with fewer than ``least_documents`` documents take their
    language's limits.
    """
    own = measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES])
    both = own.join(whole.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))

    def limits(m: str) -> list[Column]:
        sides, least = MEASURES[m]
        sketch = F.when(F.col("n") < least_documents, F.col(f"{m}_all")).otherwise(F.col(m))
        q, q_all = (F.kll_sketch_get_quantile_double(s, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))) for s in (sketch, F.col(f"{m}_all")))

        def reach(q: Column, side: int) -> Column:
            return F.greatest(spread * F.abs(q[1 + side] - q[1]), F.lit(least))

        high, high_all = q[1] + reach(q, 1), q_all[1] + reach(q_all, 1)
        high = F.when(q[1] <= high_all, F.least(high, F.greatest(high_all, q[1] + least))).otherwise(high)
        low, low_all = q[1] - reach(q, -1), q_all[1] - reach(q_all, -1)
        low = F.when(q[1] >= low_all, F.greatest(low, F.least(low_all, q[1] - least))).otherwise(low)
        return [(low if sides == "both" else F.lit(float("-inf"))).alias(f"{m}_low"), high.alias(f"{m}_high")]

    return both.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[c for m in MEASURES for c in limits(m)])


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, spread: float = 7.6, least_documents: int = 100) -> DataFrame:
    """Base counts and verdict for every row of ``docs`` (doc_id, text, lang, source).

    base_failed: fewer than ``least_words`` words, or more than
    ``most_repeated`` of them in repeated windows. Other documents are kept
    while all measures lie within the limits of their language and source; the
    limits are learned from the documents that passed the base rules. NULL
    languages and sources form groups of their own; an empty table gives an
    empty result. With a ``spread`` of 7.6 quartile distances, bell-shaped
    measures have their limits five standard deviations out.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = measure_text(docs).select(
        "*", ((F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))).alias("base_failed"),
        (F.col("word_chars") / words).alias("word_length"), (F.col("n_symbols") / words).alias("symbol_share"),
        (F.col("n_dup_lines") / F.col("n_lines")).alias("dup_line_share"), (F.col("n_repeat_words") / words).alias("repeat_share"))
    measured = kept_between_steps(measured)
    limits = adaptive_limits(measured.where("NOT base_failed"), spread, least_documents)
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))
