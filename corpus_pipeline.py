"""The corpus pipeline: raw documents in, packed training sequences out.

``STAGES`` lists its steps in order. Each takes ``(spark, docs, folder)`` and
works on everything that the step before kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm import jobs, language_id, line_templates, mixing, packing, simhash
from ordertrail.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter; label the others with the language they are
    written in, by which they are mixed later. Given labels are what is learned
    from, and single wrong ones are put right. Where no document is labelled
    there is no language to learn, and labels stay missing."""
    model = language_id.fit_language_model(docs)
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct(*docs.columns).alias("row"), "text")
    found = language_id.identify_language(rows, model).withColumn("lang_pred", F.nullif("lang_pred", F.lit(language_id.UNDECIDED)))
    return found.select(*[F.coalesce("lang_pred", "row.lang").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take recurring template lines out of the texts. A document that loses all
    its lines repeats earlier ones and goes."""
    cleaned = line_templates.drop_recurring_lines(docs).where("n_dropped = 0 OR text <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their target sizes.
    Each language is mixed by itself and keeps its part of the corpus, also if
    its sources weigh little."""
    source = F.struct("lang", F.col("source").isNull().alias("unnamed"), F.col("source").alias("name"))
    mixed = mixing.repeat_by_mix(docs.withColumn("source", source), within=("source.lang",))
    return mixed.withColumn("source", F.col("source.name"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.packed_documents(docs, jobs.word_tokenizer_file())


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_recurring_lines),
    ("near-dedup", one_of_each_group),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``. Each result is
    stored in the shared folder and read back by the next stage."""
    docs = jobs.documents(spark, folder)
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
