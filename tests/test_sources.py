"""Raw readers, typing report and the approximate summaries' error bounds."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ordertrail.plans import jobs
from ordertrail.sources.raw import MissingSourceError, load_raw_tables


def test_missing_table_is_named(spark, sf0001, scratch):
    for name in ("shop_orders", "customers"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), scratch)
    with pytest.raises(MissingSourceError, match="order_items"):
        load_raw_tables(spark, scratch)


def test_columns_bind_by_name(spark, sf0001, scratch):
    orders = spark.read.parquet(os.path.join(sf0001, "shop_orders.parquet"))
    orders.select(*reversed(orders.columns)).write.parquet(os.path.join(scratch, "shop_orders.parquet"))
    got = load_raw_tables(spark, scratch, ["shop_orders"])["shop_orders"]
    assert got.columns == orders.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, orders.collect()))


def test_parse_report_counts_failures(spark, sf001):
    rows = {(r.table_name, r.column_name): r for r in jobs.raw_sources_load(spark, sf001).collect()}
    assert len({t for t, _ in rows}) == 7
    zips = rows[("customers", "customer_zip_code_prefix")]
    raw = spark.read.parquet(os.path.join(sf001, "customers.parquet"))
    bad = raw.where(F.col("customer_zip_code_prefix").isNotNull() & ~F.trim("customer_zip_code_prefix").rlike("^[0-9]+$")).count()
    assert (zips.rows, zips.failed) == (raw.count(), bad)
    assert rows[("products", "product_category_name")].failed == 0


def test_approx_buyers_within_five_percent(spark, sf001):
    from ordertrail.operators.timeline import latest_by_key
    from ordertrail.sources.raw import load_typed_tables

    t = load_typed_tables(spark, sf001, ["shop_orders", "customers"])
    timeline = jobs.order_timeline_metrics(spark, sf001)
    buyers = latest_by_key(t["customers"], "customer_id", ["customer_unique_id"])
    exact = {
        r.purchase_month: r.n
        for r in timeline.join(buyers, "customer_id", "left").groupBy("purchase_month").agg(F.count_distinct("customer_unique_id").alias("n")).collect()
    }
    for r in jobs.approx_distinct_buyers_monthly(spark, sf001).collect():
        assert abs(r.buyers - exact[r.purchase_month]) <= 0.05 * exact[r.purchase_month]


def test_approx_quantiles_rank_error(spark, sf001):
    timeline = jobs.order_timeline_metrics(spark, sf001).where(F.col("lead_time_days").isNotNull())
    values = {}
    for r in timeline.select("customer_state", "lead_time_days").collect():
        values.setdefault(r.customer_state, []).append(r.lead_time_days)
    for r in jobs.approx_lead_time_quantiles(spark, sf001).collect():
        xs = values[r.customer_state]
        n = len(xs)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in xs)
            at_or_below = sum(x <= v for x in xs)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_csv_exports_load_like_parquet(spark, sf0001, scratch):
    from ordertrail.sources.csv import write_quoted_csv
    from ordertrail.sources.raw import load_typed_tables, table_path, type_table
    from ordertrail.sources.raw import schemas

    parquet = load_raw_tables(spark, sf0001)
    for name, df in parquet.items():
        write_quoted_csv(df.select(*reversed(df.columns)), table_path(scratch, name, "csv"))
    from_csv = load_typed_tables(spark, scratch, fmt="csv")
    for name in schemas.RAW_TABLES:
        def norm(rows):
            return sorted(repr(tuple(None if v == "" else v for v in r)) for r in rows)

        assert norm(from_csv[name].collect()) == norm(type_table(parquet[name], name).collect()), name


def test_generic_checks(spark):
    from ordertrail.operators.quality import temporal_violations, unique_key_excess

    df = spark.createDataFrame([("a", 1, 2), ("a", 3, 2), (None, None, 1), (None, 4, None)], "k string, e int, l int")
    assert df.agg(temporal_violations("e", "l")).first()[0] == 1
    assert tuple(unique_key_excess(df, ["k"]).first()) == (4, 2, 2)


def test_csv_values_that_fail_their_type_are_counted(spark, scratch):
    # A made-up export: one price is no number, one is missing.
    from ordertrail.sources.raw import parse_report, read_raw_table

    with open(os.path.join(scratch, "order_items.csv"), "w") as f:
        f.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n\"o\",1,p,s,,abc,1.5\n\"o\",2,p,s,,,1.5\n")
    report = {r.column_name: (r.raw_nulls, r.failed) for r in parse_report({"order_items": read_raw_table(spark, scratch, "order_items", "csv")}).collect()}
    assert report["price"] == (1, 1) and report["freight_value"] == (0, 0) and report["order_item_id"] == (0, 0)
