"""Delay-risk model: a random forest over the seller state, customer state and
purchase hour of each fact row.

State coding numbers each state column's values by descending fact-row
count over *all* fact rows (labelled or not), ties alphabetically, from 0;
an unseen value gets the next code. The counts are one aggregate over the
fact; only the distinct states (a bounded domain of region codes) reach the
driver, to build the ``StringIndexerModel``.

The forest (20 trees, depth at most 5, seed 42) is fitted on every row with a
known label and no holdout, so its scores are in-sample. ``maxBins`` is raised
above the number of states so every state code is usable. Scoring is
``model.transform`` plus a JVM-side ``vector_to_array``; no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_FEATURES = ["seller_state", "customer_state"]
DEFAULT_HOUR = 12
NUM_TREES = 20
MAX_DEPTH = 5
SEED = 42


def state_coding(fact: DataFrame) -> DataFrame:
    """(feature, state, code, fact_rows) for both state columns."""
    pairs = fact.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("state")) for c in STATE_FEATURES])).alias("p"))
    counts = pairs.groupBy("p.feature", "p.state").agg(F.count(F.lit(1)).alias("fact_rows"))
    rank = Window.partitionBy("feature").orderBy(F.desc("fact_rows"), F.asc("state"))
    return counts.select("feature", "state", (F.row_number().over(rank) - 1).cast("int").alias("code"), "fact_rows")


def impute_hour(df: DataFrame, value: int = DEFAULT_HOUR) -> DataFrame:
    return df.fillna({"purchase_hour": value})


@dataclass
class DelayModel:
    coding: DataFrame
    features: PipelineModel
    forest: object | None  # fitted RandomForestClassificationModel, None without labels

    def save(self, path: str) -> None:
        """Store the coding, the feature pipeline and the forest under ``path``."""
        spark = self.coding.sparkSession
        spark.createDataFrame([(self.forest is not None,)], "has_forest boolean").write.mode("errorifexists").parquet(f"{path}/info")
        self.coding.write.mode("errorifexists").parquet(f"{path}/coding")
        self.features.write().save(f"{path}/features")
        if self.forest is not None:
            self.forest.write().save(f"{path}/forest")

    @staticmethod
    def load(spark, path: str) -> "DelayModel":
        from pyspark.ml.classification import RandomForestClassificationModel

        has_forest = spark.read.parquet(f"{path}/info").first()["has_forest"]
        forest = RandomForestClassificationModel.load(f"{path}/forest") if has_forest else None
        return DelayModel(spark.read.parquet(f"{path}/coding"), PipelineModel.load(f"{path}/features"), forest)

    def training_rows(self) -> int:
        """Rows that the model was fitted on, with or without a known label."""
        return self.coding.where(F.col("feature") == STATE_FEATURES[0]).agg(F.sum("fact_rows")).first()[0] or 0

    def score(self, fact: DataFrame, mask_open: bool = True) -> DataFrame:
        """Fact + ``predicted_delay_probability``. With ``mask_open`` only
        status 'delivered' keeps its probability; other rows get NULL. With no
        fitted forest (no labelled rows) every row gets 0.0."""
        if self.forest is None:
            return fact.withColumn("predicted_delay_probability", F.lit(0.0))
        scored = self.forest.transform(self.features.transform(impute_hour(fact)))
        p = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
        if mask_open:
            p = F.when(F.col("order_status") == "delivered", p)
        return scored.withColumn("predicted_delay_probability", p).select(*fact.columns, "predicted_delay_probability")


def fit_delay_model(fact: DataFrame) -> DelayModel:
    """Fit the coding on all fact rows and the forest on labelled rows."""
    coding = state_coding(fact)
    rows = coding.select("feature", "state", "code").collect()
    labels = {f: [r["state"] for r in sorted((r for r in rows if r["feature"] == f), key=lambda r: r["code"])] for f in STATE_FEATURES}
    indexer = StringIndexerModel.from_arrays_of_labels(
        [labels[f] for f in STATE_FEATURES], inputCols=STATE_FEATURES, outputCols=[f"{f}_code" for f in STATE_FEATURES], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{f}_code" for f in STATE_FEATURES] + ["purchase_hour"], outputCol="features")
    features = PipelineModel(stages=[indexer, _plain_codes(), assembler])
    train = features.transform(impute_hour(fact.where(F.col("is_delayed").isNotNull()))).withColumn("label", F.col("is_delayed").cast("double"))
    if train.isEmpty():
        return DelayModel(coding, features, None)
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=NUM_TREES, maxDepth=MAX_DEPTH, seed=SEED, maxBins=max(32, *(len(v) + 2 for v in labels.values()))
    ).fit(train)
    return DelayModel(coding, features, forest)


def _plain_codes() -> SQLTransformer:
    """Drop the categorical tag from the state codes: they count as numbers
    ordered by frequency, which works for any number of rows and states."""
    cols = ", ".join(f"CAST({f}_code AS DOUBLE) AS {f}_code" for f in STATE_FEATURES)
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(f'{f}_code' for f in STATE_FEATURES)}), {cols} FROM __THIS__")


def open_order_scores(fact: DataFrame, model: DelayModel) -> DataFrame:
    """Unmasked scores for fact rows not delivered and without a delivery time."""
    open_rows = fact.where((F.col("order_status") != "delivered") & F.col("order_delivered_customer_date").isNull())
    return model.score(open_rows, mask_open=False).select("order_id", "seller_id", "order_status", "predicted_delay_probability")


def ranking_quality(scored: DataFrame, *keys: str) -> DataFrame:
    """Per group: rows, late_rows, mean_probability and auc, the chance that a
    late row scores above one on time, ties counted half (NULL without both).

    Rows are first counted per distinct score, of which there are few: one per
    leaf pattern of the forest, whatever the number of rows."""
    p = "predicted_delay_probability"
    counts = scored.groupBy(*keys, p).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_delayed") == 1).alias("late"))
    lower = Window.partitionBy(*keys).orderBy(p).rowsBetween(Window.unboundedPreceding, -1)
    on_time = F.col("n") - F.col("late")
    counts = counts.withColumn("wins", F.col("late") * (F.coalesce(F.sum(on_time).over(lower), F.lit(0)) + on_time / 2))
    sums = counts.groupBy(*keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum("late"), F.lit(0)).alias("late_rows"),
        (F.sum(F.col(p) * F.col("n")) / F.sum("n")).alias("mean_probability"), F.sum("wins").alias("wins"))
    return sums.select(*keys, "rows", "late_rows", "mean_probability", F.try_divide("wins", F.col("late_rows") * (F.col("rows") - F.col("late_rows"))).alias("auc"))


def delay_model_auc(scored: DataFrame) -> DataFrame:
    """Area under the ROC curve over the labelled delivered rows of a scored fact."""
    return ranking_quality(scored.where("order_status = 'delivered' AND is_delayed IS NOT NULL")).select("rows", "late_rows", "auc")


def deliveries_known_at(fact: DataFrame, time: str) -> DataFrame:
    """Fact rows purchased and delivered before ``time`` whose lateness is known."""
    now = F.lit(time).cast("timestamp_ntz")
    return fact.where(F.col("is_delayed").isNotNull() & (F.col("order_purchase_timestamp") < now) & (F.col("order_delivered_customer_date") < now))


def delay_model_holdout(fact: DataFrame, since: str = "2023-10-01 00:00:00") -> DataFrame:
    """How well a model fitted on what was known at ``since`` foresees the
    deliveries of later purchases, per purchase month. Coding and forest come
    from the earlier rows alone."""
    start = F.lit(since).cast("timestamp_ntz")
    known = fact.where(F.col("is_delayed").isNotNull())
    training = deliveries_known_at(fact, since)
    model = fit_delay_model(training)
    scored = model.score(known.where(F.col("order_purchase_timestamp") >= start), mask_open=False)
    fitted = F.lit(model.forest is not None)
    return ranking_quality(scored, "purchase_month").select(
        "purchase_month", F.lit(training.count()).cast("long").alias("training_rows"), "rows", "late_rows",
        F.when(fitted, F.col("mean_probability")).alias("mean_probability"), F.when(fitted, F.col("auc")).alias("auc"))
