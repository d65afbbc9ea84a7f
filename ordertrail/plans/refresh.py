"""The scheduled refresh: check, load dimensions, build and score the fact,
and replace the stored warehouse tables.

Order of work and why:

1. The quality gate runs first and stops the run before any write when an
   order id repeats; deliveries before purchase only warn.
2. Each dimension is merged (newest load wins) with its stored version, of
   which only the buckets that hold arriving keys are written again. A rerun with the same input merges to the same
   rows, so a refresh that stopped midway is simply run again.
3. The fact is built once and written to the shared checkpoint folder, so
   a new forest's passes and the scoring pass reuse it and a lost executor
   recomputes from there, not from the raw joins.
4. The scored fact is written as a new, unpublished version, and its freight
   is checked against the item lines from what was actually written. A full
   refresh replaces the fact; it never appends a second copy. Without scores,
   months whose rows come out as they are stored keep their files.
5. One published state then switches readers to all new tables at once.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail import schemas
from ordertrail.functions import full_ids, short_ids
from ordertrail.operators.delay_model import fit_delay_model
from ordertrail.operators.dimensions import dim_customer_rows, dim_customers, dim_review_rows, dim_reviews, dim_seller_rows, dim_sellers
from ordertrail.operators.fact import UNKNOWN_SELLER, fact_from_timeline
from ordertrail.operators.quality import enforce_freight, enforce_gate, freight_total_check, quarantine_split
from ordertrail.operators.timeline import UNKNOWN, UNKNOWN_CUSTOMER, order_timeline
from ordertrail.plans.models import MODEL, model_in_use, write_model
from ordertrail.session import shared_dir
from ordertrail.sources import warehouse
from ordertrail.sources.raw import load_raw_tables, parse_report, type_table
from ordertrail.sources.versioned import State

log = logging.getLogger(__name__)

ALL_STAGES = ("dimensions", "fact")
QUARANTINE = "quarantine_orders"
#: Source table, function for its rows, function that merges them, key columns.
_DIM_BUILDERS = {
    "dim_customers": ("customers", dim_customer_rows, dim_customers, ["customer_id"]),
    "dim_sellers": ("sellers", dim_seller_rows, dim_sellers, ["seller_id"]),
    "dim_reviews": ("order_reviews", dim_review_rows, dim_reviews, ["order_id", "review_id"]),
}


def write_dimension(spark: SparkSession, root: str, name: str, tables: dict[str, DataFrame], seen: State) -> list[str]:
    """Merge the new rows into the dimension as stored in a state, and write
    the buckets that change as a version that is not yet visible. Returns the
    folders of the whole dimension."""
    source, rows, build, keys = _DIM_BUILDERS[name]
    store = warehouse.table(spark, root, name)
    return warehouse.upsert_buckets(store, seen, rows(tables[source]), keys, lambda stored, new: build(new, stored))


def load_dimension(spark: SparkSession, root: str, name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Merge the new rows into the stored dimension and publish a new version."""
    states = warehouse.state_log(spark, root)
    seen = states.latest()
    state = states.publish({name: write_dimension(spark, root, name, tables, seen)}, seen)
    return warehouse.table(spark, root, name).read(state)


def build_fact(tables: dict[str, DataFrame], quarantine: bool = False) -> DataFrame:
    t = {name: short_ids(df) for name, df in tables.items()}
    orders = quarantine_split(t["shop_orders"])[0] if quarantine else t["shop_orders"]
    timeline = order_timeline(orders, t["customers"])
    return full_ids(fact_from_timeline(timeline, t["order_items"], t["products"], t["category_translation"], t["sellers"]))


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, seen: State, score: bool = True,
                 stages: tuple[str, ...] = ALL_STAGES, quarantine: bool = False, refit: bool = False) -> dict[str, list[str]]:
    """All of a refresh but its last step: check the input and write new
    versions, which no reader sees yet. Returns their folders by table."""
    enforce_gate(tables["shop_orders"])
    written = {}
    if quarantine:
        rejected = quarantine_split(tables["shop_orders"])[1]
        written[QUARANTINE] = [warehouse.table(spark, root, QUARANTINE).write_version(rejected, seen=seen)[1]]
    if "dimensions" in stages:
        written |= {name: write_dimension(spark, root, name, tables, seen) for name in _DIM_BUILDERS}
    if "fact" in stages:
        shared_dir(spark)
        fact = build_fact(tables, quarantine).checkpoint(eager=True)
        columns, store = schemas.FACT_COLUMNS, warehouse.table(spark, root, warehouse.FACT)
        if score:
            model = None if refit else model_in_use(spark, root, seen)
            if model is None:
                model = fit_delay_model(fact)
                written[MODEL] = [write_model(spark, root, model, seen)]
            columns = columns + ["predicted_delay_probability"]
            # Scoring keeps the order of rows, so it comes after the sort, whose range sampling would score them twice.
            fact = model.score(warehouse.fact_layout(fact))
            written[warehouse.FACT] = [store.write_version(fact.select(*columns), partition_by=["purchase_month"], seen=seen)[1]]
        else:
            written[warehouse.FACT] = warehouse.replace_fact(store, seen, fact.select(*columns))
        stored = store.read(State(tables=written))
        enforce_freight(freight_total_check(stored, tables["order_items"], stored))
    return written


def refresh(spark: SparkSession, tables: dict[str, DataFrame], root: str, score: bool = True,
            stages: tuple[str, ...] = ALL_STAGES, quarantine: bool = False, refit: bool = False) -> DataFrame | None:
    """Run the refresh over typed raw tables into the warehouse at ``root``.
    Scores come from the warehouse's model in use. If it has none, or with
    ``refit`` on, a new one is fitted and published with the tables.
    With ``quarantine`` on, orders delivered before their purchase are stored
    with their reason in ``quarantine_orders`` and kept out of the fact. All
    tables become visible together. Returns the stored fact (None when the
    fact stage did not run and none was stored before)."""
    states = warehouse.state_log(spark, root)
    seen = states.latest()
    state = states.publish(write_tables(spark, tables, root, seen, score, stages, quarantine, refit), seen)
    stored = warehouse.Snapshot(spark, root, state).read(warehouse.FACT)
    if stored is None:
        return None
    columns = schemas.FACT_COLUMNS + (["predicted_delay_probability"] if "predicted_delay_probability" in stored.columns else [])
    return stored.select(*columns)


def _corrected(stored: DataFrame, loaded: DataFrame, dimension: DataFrame, side: str, filler: str) -> DataFrame:
    """Order and month of the ``stored`` rows whose ``side`` ("customer" or
    "seller") has another state since it was ``loaded`` again. The column
    ``side`` holds its id and new state."""
    key, state = f"{side}_id", f"{side}_state"
    states = dimension.join(loaded.select(key).distinct(), key, "left_semi").select(key, F.coalesce(state, F.lit(UNKNOWN)).alias("_state"))
    rows = stored.where(F.col(key) != filler).select("order_id", "purchase_month", key, state).join(states, key)
    return rows.where(F.col(state) != F.col("_state")).select("order_id", "purchase_month", F.struct(F.col(key).alias("id"), F.col("_state").alias("state")).alias(side))


def refresh_changed(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Bring the warehouse at ``root`` up to date from typed raw rows that are
    new or changed since the last run; the stored fact ends as a full refresh
    would leave it, without scores for new rows.

    ``tables`` holds changed orders with all their item lines, changed
    customers and sellers, and the whole product and translation tables. An
    order that arrives again replaces all its stored rows. A state that a new
    load corrects also changes the rows of older orders. The ids and states of
    stored rows tell which months hold such rows; only these months are read in
    full and written again. They and the dimensions become visible at once.
    Repeating a run, also one that stopped midway, changes nothing more.
    """
    enforce_gate(tables["shop_orders"])
    shared_dir(spark)
    states = warehouse.state_log(spark, root)
    seen = states.latest()
    written = {name: write_dimension(spark, root, name, tables, seen) for name in ("dim_customers", "dim_sellers")}
    customers, sellers = (warehouse.table(spark, root, name).read(State(tables=written)) for name in written)
    new = build_fact(dict(tables, customers=customers, sellers=sellers)).select(*schemas.FACT_COLUMNS).checkpoint()
    enforce_freight(freight_total_check(new, tables["order_items"], new))
    store = warehouse.table(spark, root, warehouse.FACT)
    stored = store.read(seen)
    if stored is None:
        written[warehouse.FACT] = [store.write_version(warehouse.fact_layout(new), partition_by=["purchase_month"], seen=seen)[1]]
        return store.read(states.publish(written, seen))

    # First only the columns that can tell: ids and states of the stored rows.
    replaced = tables["shop_orders"].select("order_id").where("order_id IS NOT NULL")
    corrected = _corrected(stored, tables["customers"], customers, "customer", UNKNOWN_CUSTOMER).unionByName(
        _corrected(stored, tables["sellers"], sellers, "seller", UNKNOWN_SELLER), allowMissingColumns=True).checkpoint()
    touched = [corrected, new, stored.join(replaced, "order_id", "left_semi")]
    months = [r[0] for r in reduce(DataFrame.union, [rows.select("purchase_month") for rows in touched]).distinct().collect()]
    if months:
        # All changes of an order in one row, so that whole stored rows are joined only once.
        changes = corrected.drop("purchase_month").unionByName(replaced.withColumn("_replaced", F.lit(True)), allowMissingColumns=True)
        changes = changes.groupBy(F.col("order_id").alias("_order")).agg(
            F.max("_replaced").alias("_replaced"), *[F.map_from_entries(F.collect_set(side)).alias(f"_{side}") for side in ("customer", "seller")])
        older = stored.where(F.col("purchase_month").isin(months)).join(changes, F.col("order_id").eqNullSafe(F.col("_order")), "left").where("_replaced IS NULL")
        older = older.withColumns({f"{side}_state": F.coalesce(F.try_element_at(f"_{side}", F.col(f"{side}_id")), f"{side}_state") for side in ("customer", "seller")})
        older = older.withColumn("route", F.concat_ws(" -> ", "seller_state", "customer_state")).select(*stored.columns)
        written[warehouse.FACT] = warehouse.write_months(store, seen, older.unionByName(new, allowMissingColumns=True), months)
    return store.read(states.publish(written, seen))


def refresh_from_csv(spark: SparkSession, folder: str, root: str, **options) -> DataFrame | None:
    """``refresh`` from the seven CSV exports in ``folder``. A missing file
    stops the run before anything is written. Columns with values that fail
    their declared type are logged with the number of such values."""
    raw = load_raw_tables(spark, folder, fmt="csv")
    for r in parse_report(raw).where("failed > 0").collect():
        log.warning("%s.%s: %d of %d values do not parse", r["table_name"], r["column_name"], r["failed"], r["rows"])
    return refresh(spark, {name: type_table(df, name) for name, df in raw.items()}, root, **options)
