"""Mixing sources to target weights by capped water-filling.

Sources share the corpus size by weight. A source never repeats more than
``max_epochs`` times; what it cannot take is shared among the others, again by
weight, until nobody is above its cap. Sampling then takes every document a
whole number of times, and a seeded part of the source once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertrail.llm.text import kept_between_steps, word_count

#: Parts that a source is cut into for sampling, so a large one spreads out.
PARTS = 4096


def cycling_weights(sources: DataFrame, weights: tuple[float, ...], within: tuple[str, ...] = ()) -> DataFrame:
    """``sources`` (one row per source) with column weight: the given weights
    in turn, by source name in code-point order, NULL last. They start anew for
    each value of ``within``."""
    place = F.row_number().over(Window.partitionBy(*within).orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def water_fill(sources: DataFrame, max_epochs: float, within: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``target`` to rows (source, source_size, weight). Only sources that
    agree in ``within`` share their sizes.

    By size per weight, sources that reach their cap come first. Each source's
    level is what one unit of weight gets if all before it are capped; the
    first source that stays under its cap sets the level for the rest.
    """
    cap = F.col("source_size") * max_epochs
    by_ratio = Window.partitionBy(*within).orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(*within).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    ranked = sources.select("*", level.alias("_level"), F.row_number().over(by_ratio).alias("_place"))
    free = F.when(cap > F.col("_level") * F.col("weight"), F.struct("_place", "_level"))
    settled = ranked.withColumn("_first", F.min(free).over(everything))
    target = F.when(F.col("_place") < F.coalesce(F.col("_first._place"), F.lit(1 << 31)), cap).otherwise(F.col("_first._level") * F.col("weight"))
    return settled.select(*sources.columns, target.cast("double").alias("target"))


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 17, within: tuple[str, ...] = ()) -> DataFrame:
    """How often each document of (doc_id, source, size) enters the mix.

    Returns doc_id, source, size, source_size, target and repeats. Documents of
    size 0 or without a source take part like others. Rows with equal id and
    source are one unit and repeat together. The choice depends only on ids and
    the seed, so reruns agree. An empty table gives an empty result. A source may
    be a struct; ``within`` names those of its fields (``source.lang``) whose
    values are mixed apart, each keeping its own size.
    """
    units = sized.groupBy("source", "doc_id").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("_rows"))
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    units = units.select("*", draw.alias("_draw"), F.pmod(draw, F.lit(PARTS)).alias("_part"))
    parts = units.groupBy("source", "_part").agg(F.sum("size").alias("_part_size"))
    sources = water_fill(cycling_weights(parts.groupBy("source").agg(F.sum("_part_size").alias("source_size")), weights, within), max_epochs, within)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_start", F.coalesce(F.sum("_part_size").over(earlier), F.lit(0)))
    plan = starts.alias("p").join(sources.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))).select(
        F.col("p.source").alias("_source"), F.col("_part").alias("_plan_part"), "_start", "source_size", "target",
        F.floor(rate).alias("_whole"), ((rate - F.floor(rate)) * F.col("source_size")).alias("_extra"))
    within = Window.partitionBy("source", "_part").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = units.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    middle = F.col("_start") + F.col("_before") + F.col("size") / 2
    joined = placed.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_plan_part")))
    return joined.select("doc_id", "source", (F.col("size") / F.col("_rows")).cast("long").alias("size"), "source_size", "target",
                         (F.col("_whole") + (middle < F.col("_extra")).cast("long")).alias("repeats"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the words of each text; NULL has none."""
    return kept_between_steps(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Each document's size and the words the mix takes of it, with its
    source's size and target. Repeated rows are answered once per row."""
    sized = sized_documents(docs)
    plan = mix_sources(sized).select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "source_size", "target", "repeats")
    own: Column = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return sized.join(plan, own).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def repeat_by_mix(docs: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as planned, with its
    columns unchanged. For ``within`` see ``mix_sources``."""
    plan = mix_sources(sized_documents(docs), within=within).where("repeats > 0").select(F.struct("doc_id", "source").alias("key"), "repeats")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct("doc_id", "source").alias("key"))
    return rows.join(plan, "key").select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")
