"""Named jobs over a folder of raw extracts (``<table_dir>/<table>.parquet``).

Each function takes ``(spark, table_dir)``, reads only the tables it needs,
and returns a lazy DataFrame unless it stores tables or fits a model, in which
case it says so. They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail import schemas
from ordertrail.operators import distributions as dist
from ordertrail.operators import causes, quality, reports, service
from ordertrail.operators.delay_model import delay_model_auc as _auc
from ordertrail.operators.delay_model import delay_model_holdout as _holdout
from ordertrail.operators.delay_model import fit_delay_model, open_order_scores
from ordertrail.operators.dimensions import dim_reviews
from ordertrail.operators.fact import fact_core, fact_from_timeline
from ordertrail.operators.timeline import order_spans
from ordertrail.operators.timeline import order_timeline as _order_timeline
from ordertrail.session import new_run_dir, shared_dir
from ordertrail.sources.raw import load_raw_tables, load_typed_tables, parse_report

ORDER_TABLES = ["shop_orders", "customers"]
ALL_TABLES = schemas.RAW_TABLES
FACT_TABLES = ["shop_orders", "order_items", "products", "category_translation", "customers", "sellers"]


def _t(spark: SparkSession, table_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return load_typed_tables(spark, table_dir, names)


def _timeline(t: dict[str, DataFrame]) -> DataFrame:
    return _order_timeline(t["shop_orders"], t["customers"])


def _spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order grain for reports that never use the destination state."""
    return order_spans(_t(spark, table_dir, ["shop_orders"])["shop_orders"])


def _core(spark: SparkSession, table_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fact rows without lookups, for reports that use only sellers, spans and
    freight; also returns the typed tables it read."""
    t = _t(spark, table_dir, ["shop_orders", "order_items", "sellers", "order_reviews"])
    return fact_core(order_spans(t["shop_orders"]), t["order_items"]), t


def _fact(t: dict[str, DataFrame]) -> DataFrame:
    return fact_from_timeline(_timeline(t), t["order_items"], t["products"], t["category_translation"], t["sellers"])


# Order grain.
def order_timeline_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    return _timeline(_t(spark, table_dir, ORDER_TABLES))


def delay_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.delay_rate(_spans(spark, table_dir))


def delay_trend_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.delay_trend_monthly(_spans(spark, table_dir))


def delay_by_purchase_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.delay_by_purchase_hour(_spans(spark, table_dir))


def failed_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.failed_orders(_spans(spark, table_dir))


def phase_breakdown_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.phase_breakdown_monthly(_spans(spark, table_dir))


def customer_state_performance(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.customer_state_performance(order_timeline_metrics(spark, table_dir))


def lifecycle_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return dist.lifecycle_events(_spans(spark, table_dir))


def approx_lead_time_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return dist.approx_lead_time_quantiles(order_timeline_metrics(spark, table_dir))


def approx_distinct_buyers_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ORDER_TABLES)
    return dist.approx_distinct_buyers_monthly(t["shop_orders"], t["customers"])


def review_score_by_delay(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ["shop_orders", "order_reviews"])
    return reports.review_score_by_delay(order_spans(t["shop_orders"]), dim_reviews(t["order_reviews"]))


# Complete delivered orders (exploration).
def _orders(spark: SparkSession, table_dir: str) -> DataFrame:
    return _t(spark, table_dir, ["shop_orders"])["shop_orders"]


def phase_means(spark: SparkSession, table_dir: str) -> DataFrame:
    return dist.phase_means(_orders(spark, table_dir))


def approval_to_delivery_median(spark: SparkSession, table_dir: str) -> DataFrame:
    return dist.exact_median(dist.approval_to_delivery_days(_orders(spark, table_dir)))


def approval_to_delivery_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    return dist.equal_width_histogram(dist.approval_to_delivery_days(_orders(spark, table_dir)))


def approval_to_delivery_density(spark: SparkSession, table_dir: str) -> DataFrame:
    return dist.gaussian_density(dist.approval_to_delivery_days(_orders(spark, table_dir)))


def lifecycle_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    return dist.lifecycle_sample(_orders(spark, table_dir))


def quality_gate(spark: SparkSession, table_dir: str) -> DataFrame:
    return quality.quality_gate(_orders(spark, table_dir))


def dq_quarantine_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    return quality.quarantine_flags(_orders(spark, table_dir))


# Fact grain.
def fact_deliveries_build(spark: SparkSession, table_dir: str) -> DataFrame:
    return _fact(_t(spark, table_dir, FACT_TABLES))


def seller_state_performance(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.seller_state_performance(fact_deliveries_build(spark, table_dir))


def worst_routes(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.worst_routes(fact_deliveries_build(spark, table_dir))


def route_monthly_delay(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.route_monthly_delay(fact_deliveries_build(spark, table_dir))


def state_delay_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.state_delay_rollup(fact_deliveries_build(spark, table_dir))


def category_delay_performance(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ["shop_orders", "order_items", "products", "category_translation"])
    core = fact_core(order_spans(t["shop_orders"]), t["order_items"], t["products"], t["category_translation"])
    return reports.category_delay_performance(core)


def freight_lead_time_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.freight_lead_time_pairs(_core(spark, table_dir)[0])


def freight_band_lead_time(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.freight_band_lead_time(_core(spark, table_dir)[0])


def seller_bottlenecks(spark: SparkSession, table_dir: str) -> DataFrame:
    fact, t = _core(spark, table_dir)
    return reports.seller_bottlenecks(fact, t["sellers"], k=100)


def top_bottleneck_sellers(spark: SparkSession, table_dir: str) -> DataFrame:
    fact, t = _core(spark, table_dir)
    return reports.seller_bottlenecks(fact, t["sellers"], k=10)


def seller_delay_trend_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.seller_delay_trend_monthly(_core(spark, table_dir)[0])


def review_answer_lag(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ORDER_TABLES + ["order_reviews"])
    return reports.review_answer_lag(_timeline(t), dim_reviews(t["order_reviews"]))


def seller_shipping_limit_breaches(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ORDER_TABLES + ["order_items"])
    return reports.seller_shipping_limit_breaches(_timeline(t), t["order_items"])


def seller_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    fact, t = _core(spark, table_dir)
    return reports.seller_scorecard(fact, dim_reviews(t["order_reviews"]))


def review_delay_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    fact, t = _core(spark, table_dir)
    return reports.review_delay_pairs(fact, dim_reviews(t["order_reviews"]))


def review_box_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    return dist.review_box_stats(review_delay_pairs(spark, table_dir))


def freight_total_check(spark: SparkSession, table_dir: str) -> DataFrame:
    fact, t = _core(spark, table_dir)
    return quality.freight_total_check(fact, t["order_items"], fact)


def load_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ORDER_TABLES + ["order_items"])
    timeline = _timeline(t)
    return quality.load_reconciliation(t["shop_orders"], t["order_items"], timeline, fact_core(timeline, t["order_items"]))


def raw_sources_load(spark: SparkSession, table_dir: str) -> DataFrame:
    return parse_report(load_raw_tables(spark, table_dir))


def delay_accountability(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ["shop_orders", "order_items"])
    return causes.delay_accountability(order_spans(t["shop_orders"]), t["order_items"])


def open_order_backlog(spark: SparkSession, table_dir: str) -> DataFrame:
    return causes.open_order_backlog(order_timeline_metrics(spark, table_dir))


def route_freight_value(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ORDER_TABLES + ["order_items", "products", "sellers"])
    fact = fact_from_timeline(_timeline(t), t["order_items"], None, None, t["sellers"])
    return causes.route_freight_value(fact, t["order_items"], t["products"])


def carrier_transit_by_route_distance(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ["shop_orders", "order_items"])
    raw = load_raw_tables(spark, table_dir, ["customers", "sellers"])
    places = spark.read.schema(schemas.ZIP_PLACES).parquet(f"{table_dir}/zip_places.parquet")
    return causes.carrier_transit_by_route_distance(t["shop_orders"], t["order_items"], raw["customers"], raw["sellers"], places)


def carrier_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ORDER_TABLES + ["order_items", "sellers"])
    fact = fact_from_timeline(_timeline(t), t["order_items"], None, None, t["sellers"])
    parcels = spark.read.schema(schemas.PARCELS).parquet(f"{table_dir}/parcels.parquet")
    return service.carrier_scorecard(fact, t["shop_orders"], t["order_items"], parcels)


def repurchase_after_delay(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ORDER_TABLES)
    return service.repurchase_after_delay(t["shop_orders"], t["customers"])


def promise_backtest(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ORDER_TABLES + ["order_items", "sellers"])
    return service.promise_backtest(fact_from_timeline(_timeline(t), t["order_items"], None, None, t["sellers"]))


def late_review_words(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _t(spark, table_dir, ["shop_orders", "order_reviews"])
    return service.late_review_words(t["shop_orders"], t["order_reviews"])


# Delay model (these fit a forest when called).
MODEL_COLUMNS = ["order_id", "seller_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "is_delayed", "purchase_hour", "customer_state", "seller_state", "purchase_month"]


def _checkpointed_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fact, written once to the shared checkpoint folder so the model's
    many passes and the scoring pass do not recompute the joins."""
    shared_dir(spark)
    return fact_deliveries_build(spark, table_dir).checkpoint(eager=True)


def _model_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fact columns that the model jobs read, without the category lookup,
    checkpointed to the shared folder for the forest's many passes."""
    shared_dir(spark)
    t = _t(spark, table_dir, ORDER_TABLES + ["order_items", "sellers"])
    return fact_from_timeline(_timeline(t), t["order_items"], None, None, t["sellers"]).select(*MODEL_COLUMNS).checkpoint(eager=True)


def delay_model_training(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fits the forest, stores it with its coding in a fresh folder of the
    shared folder, and returns the stored state coding."""
    model = fit_delay_model(_model_fact(spark, table_dir))
    path = new_run_dir(spark, "delay-model")
    model.save(path)
    return spark.read.parquet(f"{path}/coding")


def delay_risk_scoring(spark: SparkSession, table_dir: str) -> DataFrame:
    fact = _model_fact(spark, table_dir)
    return fit_delay_model(fact).score(fact).select("order_id", "seller_id", "order_status", "predicted_delay_probability")


def open_order_risk_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    fact = _model_fact(spark, table_dir)
    return open_order_scores(fact, fit_delay_model(fact))


def delay_model_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    fact = _model_fact(spark, table_dir)
    return _auc(fit_delay_model(fact).score(fact))


def delay_model_holdout(spark: SparkSession, table_dir: str) -> DataFrame:
    return _holdout(_model_fact(spark, table_dir))


# Stored warehouse. Each job works on the warehouse at ``root``, or on a new one
# under the shared folder when none is named.
def hourly_refresh(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    from ordertrail.plans.refresh import refresh

    return refresh(spark, _t(spark, table_dir, ALL_TABLES), root or new_run_dir(spark, "warehouse"))


def _dimension_job(spark: SparkSession, table_dir: str, name: str, source: str, root: str | None) -> DataFrame:
    from ordertrail.plans.refresh import load_dimension

    return load_dimension(spark, root or new_run_dir(spark, "warehouse"), name, _t(spark, table_dir, [source]))


def dim_customers_load(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    return _dimension_job(spark, table_dir, "dim_customers", "customers", root)


def dim_sellers_load(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    return _dimension_job(spark, table_dir, "dim_sellers", "sellers", root)


def dim_reviews_load(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    return _dimension_job(spark, table_dir, "dim_reviews", "order_reviews", root)


def _scored_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    fact = _checkpointed_fact(spark, table_dir)
    return fit_delay_model(fact).score(fact)


def fact_export_conform(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scored fact in the warehouse's 21-column export shape; fails on a NULL
    in a required column."""
    from ordertrail.operators.export import conform_export

    return conform_export(_scored_fact(spark, table_dir))


def warehouse_batch_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sends the scored fact as JSON-lines batches into a fresh shared folder
    and returns what arrived there."""
    from ordertrail.sources.batches import export, json_lines_writer

    folder = new_run_dir(spark, "export")
    scored = _scored_fact(spark, table_dir).select(*(schemas.FACT_COLUMNS + ["predicted_delay_probability"]))
    export(scored, json_lines_writer(folder))
    return read_exported(spark, folder)


def read_exported(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON-lines batches back with the scored fact's declared types."""
    text = ", ".join(f"{f.name} string" for f in schemas.SCORED_FACT.fields)
    raw = spark.read.schema(text).json(folder)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SCORED_FACT.fields])


# Regions by poorly rated deliveries, asked of the stored warehouse in plain SQL.
POORLY_RATED_REGIONS_SQL = """
    WITH rated AS (SELECT order_id, min(review_score) AS worst_score FROM dim_reviews GROUP BY order_id)
    SELECT customer_state, count(*) AS deliveries, count_if(worst_score <= 2) AS poorly_rated
    FROM fact_deliveries JOIN rated USING (order_id)
    GROUP BY customer_state
    ORDER BY poorly_rated DESC, customer_state
"""


def warehouse_sql(spark: SparkSession, table_dir: str, sql: str = POORLY_RATED_REGIONS_SQL, root: str | None = None) -> DataFrame:
    """Run ``sql`` over the stored fact and dimensions of the warehouse at
    ``root``. Without one, a new warehouse is first filled from the raw tables."""
    from ordertrail.plans.refresh import refresh
    from ordertrail.sources.warehouse import warehouse_sql as run_sql

    if root is None:
        root = new_run_dir(spark, "warehouse")
        refresh(spark, _t(spark, table_dir, ALL_TABLES), root, score=False)
    return run_sql(spark, root, sql)


# Streams over the folder's extract files (one table file -> one batch or more).
def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run_dir = new_run_dir(spark, name)
    return f"{run_dir}/out", f"{run_dir}/checkpoint"


def order_stream_monthly_delay(spark: SparkSession, table_dir: str) -> DataFrame:
    from ordertrail.streaming.orders import monthly_delay_stream

    out, ck = _stream_dirs(spark, "monthly-delay-stream")
    return monthly_delay_stream(spark, table_dir, out, ck, glob="shop_orders.parquet")


def daily_order_windows_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    from ordertrail.streaming.orders import daily_windows_stream

    out, ck = _stream_dirs(spark, "daily-windows-stream")
    return daily_windows_stream(spark, table_dir, out, ck, glob="shop_orders.parquet")


def late_delivery_alert_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    from ordertrail.streaming.orders import late_alert_stream

    out, ck = _stream_dirs(spark, "late-alert-stream")
    return late_alert_stream(spark, table_dir, _t(spark, table_dir, ["customers"])["customers"], out, ck, glob="shop_orders.parquet")


def order_stream_fact_append(spark: SparkSession, table_dir: str) -> DataFrame:
    from ordertrail.streaming.orders import fact_append_stream

    out, ck = _stream_dirs(spark, "fact-stream")
    return fact_append_stream(spark, table_dir, _t(spark, table_dir, FACT_TABLES), out, ck, glob="shop_orders.parquet")


def seller_change_stream_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    from ordertrail.streaming.dimensions import dimension_upsert_stream

    out, ck = _stream_dirs(spark, "sellers-stream")
    return dimension_upsert_stream(spark, table_dir, "sellers", out, ck, glob="sellers.parquet")


def customer_change_stream_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    from ordertrail.streaming.dimensions import dimension_upsert_stream

    out, ck = _stream_dirs(spark, "customers-stream")
    return dimension_upsert_stream(spark, table_dir, "customers", out, ck, glob="customers.parquet")


def review_stream_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    from ordertrail.streaming.dimensions import review_dedup_stream

    out, ck = _stream_dirs(spark, "reviews-stream")
    return review_dedup_stream(spark, table_dir, out, ck, glob="order_reviews.parquet")


def complaint_alert_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    from ordertrail.streaming.complaints import complaint_alert_stream

    out, ck = _stream_dirs(spark, "complaint-stream")
    return complaint_alert_stream(spark, table_dir, out, ck, orders_glob="shop_orders.parquet", reviews_glob="order_reviews.parquet")
