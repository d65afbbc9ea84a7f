"""Versioned tables, dimension upserts, refresh, backfill and batch export."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ordertrail import schemas
from ordertrail.functions import full_ids, short_ids
from ordertrail.operators.quality import QualityGateError
from ordertrail.plans.refresh import build_fact, load_dimension, refresh, refresh_changed
from ordertrail.sources import warehouse
from ordertrail.sources.versioned import VersionedTable
from tests.tables import LOAD, item, order, tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ids_are_short_in_shuffles_and_whole_afterwards(spark):
    # Ids made up for the test: a digest, and texts that are almost one.
    ids = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "abc", "ab", "ab\n", "", "10", "é", "UNKNOWN_SELLER", None]
    short = short_ids(spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "n int, order_id string")).repartition(3, "order_id")
    assert short.where("n = 0").select(F.octet_length("order_id")).first()[0] == 17
    assert [r.order_id for r in full_ids(short).orderBy("n").collect()] == ids and short.select("order_id").distinct().count() == len(ids)


def test_reader_sees_previous_version_until_publish(spark, scratch):
    store = VersionedTable(spark, f"{scratch}/t")
    assert store.read() is None
    store.commit(spark.range(3))
    seq, path = store.write_version(spark.range(5))
    assert store.read().count() == 3
    store.publish(seq, path)
    assert store.read().count() == 5


def test_dimension_upsert_newest_wins_and_is_idempotent(spark, scratch):
    later = dt.datetime(2024, 1, 1, 3)
    first = tables(spark, [order("o1")], sellers=[("s1", "01000", "old", "AA", LOAD), ("s2", "02000", "keep", "BB", LOAD)])
    load_dimension(spark, scratch, "dim_sellers", first)
    second = tables(spark, [order("o1")], sellers=[("s1", "01000", "new", "CC", later), ("s1", "01000", "new", "CC", later)])
    after = load_dimension(spark, scratch, "dim_sellers", second)
    got = {r.seller_id: (r.seller_city, r.seller_zip_code_prefix) for r in after.collect()}
    assert got == {"s1": ("new", 1000), "s2": ("keep", 2000)}
    stale = tables(spark, [order("o1")], sellers=[("s1", "01000", "stale", "DD", LOAD)])
    again = load_dimension(spark, scratch, "dim_sellers", stale)
    assert _rows(again) == _rows(after)


def test_a_load_of_one_key_rewrites_one_bucket(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "BUCKET_ROWS", 10)

    def load(ids, city, hour):
        sellers = [(f"s{i}", "01000", city, "AA", dt.datetime(2024, 1, 1, hour)) for i in ids]
        got = load_dimension(spark, scratch, "dim_sellers", tables(spark, [order("o1")], sellers=sellers))
        assert got.columns == schemas.DIM_SELLERS
        return {r.seller_id: r.seller_city for r in got.collect()}

    store = warehouse.table(spark, scratch, "dim_sellers")
    want = dict.fromkeys([f"s{i}" for i in range(60)], "old")
    assert load(range(60), "old", 0) == want
    first = store.partition_folders("key_bucket")
    assert set(first) == set(range(8, 16)) and len(glob.glob(f"{store.folders()[0]}/*/*.parquet")) == 8
    want["s7"] = "new"
    assert load([7], "new", 1) == want and load([7], "stale", 0) == want
    second = store.partition_folders("key_bucket")
    assert sum(first[b] != second[b] for b in first) == 1
    assert load([], "none", 2) == want and store.partition_folders("key_bucket") == second
    want |= dict.fromkeys([f"s{i}" for i in range(50, 100)], "more")
    assert load(range(50, 100), "more", 2) == want
    assert load([7], "last", 3) == want | {"s7": "last"}
    assert set(store.partition_folders("key_bucket")) == set(range(16, 32))  # grown past ten rows a bucket


def test_dimensions_start_empty_or_without_buckets(spark, scratch):
    none = tables(spark, [order("o1")], sellers=[])
    one = tables(spark, [order("o1")])
    assert load_dimension(spark, scratch, "dim_sellers", none).count() == 0
    assert load_dimension(spark, scratch, "dim_sellers", none).count() == 0
    assert load_dimension(spark, scratch, "dim_sellers", one).count() == 1
    store = warehouse.table(spark, f"{scratch}/plain", "dim_sellers")
    store.commit(load_dimension(spark, scratch, "dim_sellers", one).withColumn("seller_id", F.lit("s0")))
    assert load_dimension(spark, f"{scratch}/plain", "dim_sellers", one).count() == 2


def test_refresh_twice_stores_the_same_fact(spark, scratch):
    t = tables(spark, [order("o1"), order("o2", delivered="2023-01-05 00:00:00")], items=[item("o1", 1), item("o2", 1)])
    one = _rows(refresh(spark, t, scratch))
    two = _rows(refresh(spark, t, scratch))
    assert one == two and len(one) == 2
    assert warehouse.table(spark, scratch, "dim_customers").read().count() == 1


def test_failed_gate_writes_nothing(spark, scratch):
    t = tables(spark, [order("o1"), order("o1")])
    with pytest.raises(QualityGateError):
        refresh(spark, t, scratch)
    for name in ("fact_deliveries", "dim_customers", "dim_sellers", "dim_reviews"):
        assert warehouse.table(spark, scratch, name).read() is None


def test_backfill_replaces_only_chosen_months(spark, scratch):
    rows = [order("jan"), order("feb", purchase="2023-02-01 10:00:00", approved="2023-02-01 11:00:00"),
            order("mar", purchase="2023-03-01 10:00:00", approved="2023-03-01 11:00:00")]
    t = tables(spark, rows, items=[item("jan", 1), item("feb", 1), item("mar", 1)])
    stale = dict(t, order_items=t["order_items"].withColumn("freight_value", F.lit(None).cast(schemas.MONEY)))
    store = warehouse.table(spark, scratch, warehouse.FACT)
    path = store.commit(warehouse.fact_layout(build_fact(stale).select(*schemas.FACT_COLUMNS)), partition_by=["purchase_month"])
    jan_files = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/purchase_month=202301/*")}
    rebuilt = build_fact(t).where(F.col("order_id") != "mar")
    warehouse.overwrite_months(spark, scratch, rebuilt, [202302, 202303])
    warehouse.overwrite_months(spark, scratch, rebuilt, [202302, 202303])
    got = {r.order_id: r.freight_value for r in store.read().collect()}
    assert got == {"jan": None, "feb": 10}
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{path}/purchase_month=202301/*")} == jan_files
    assert f"{path}/purchase_month=202301" in store.current()[1]
    warehouse.overwrite_months(spark, scratch, rebuilt.limit(0), [202301, 202302])
    assert store.read().count() == 0 and store.read().columns == schemas.FACT_COLUMNS


def test_changed_rows_bring_the_fact_up_to_date(spark, scratch):
    later = dt.datetime(2024, 1, 1, 3)
    feb = dict(purchase="2023-02-01 10:00:00", approved="2023-02-01 11:00:00")
    first = tables(spark, [order("old"), order("open", status="shipped", delivered=None), order("feb", **feb)],
                   items=[item("old", 1), item("open", 1), item("open", 2, freight=5.0), item("feb", 1, seller="s2")],
                   sellers=[("s1", "01000", "a", "AA", LOAD), ("s2", "02000", "b", "BB", LOAD)])
    refresh_changed(spark, first, scratch)
    store = warehouse.table(spark, scratch, warehouse.FACT)
    feb_folder = store.partition_folders("purchase_month")[202302]
    second = tables(spark, [order("open"), order("new")], items=[item("open", 1), item("new", 1)], sellers=[("s1", "01000", "a", "CC", later)])
    once = _rows(refresh_changed(spark, second, scratch))
    whole = tables(spark, [order("old"), order("open"), order("new"), order("feb", **feb)],
                   items=[item("old", 1), item("open", 1), item("new", 1), item("feb", 1, seller="s2")],
                   sellers=[("s1", "01000", "a", "CC", later), ("s2", "02000", "b", "BB", LOAD)])
    assert once == _rows(build_fact(whole).select(*schemas.FACT_COLUMNS))
    assert _rows(refresh_changed(spark, second, scratch)) == once
    assert store.partition_folders("purchase_month")[202302] == feb_folder


def test_customer_and_sellers_of_one_stored_order_move_together(spark, scratch):
    later = dt.datetime(2024, 1, 1, 3)
    orders, items = [order("a"), order("b")], [item("a", 1), item("a", 2, seller="s2"), item("b", 1)]
    old = dict(customers=[("c1", "u1", "01000", "a", "AA", LOAD)], sellers=[("s1", "01000", "a", "AA", LOAD), ("s2", "02000", "b", "BB", LOAD)])
    new = dict(customers=[("c1", "u1", "01000", "a", "CC", later)], sellers=[("s1", "01000", "a", "DD", later), ("s2", "02000", "b", "EE", later)])
    refresh_changed(spark, tables(spark, orders, items=items, **old), scratch)
    got = refresh_changed(spark, tables(spark, [order("b")], items=items[2:], **new), scratch)
    assert _rows(got) == _rows(build_fact(tables(spark, orders, items=items, **new)).select(*schemas.FACT_COLUMNS))


def test_quarantine_keeps_rejected_orders_out_of_the_fact(spark, scratch):
    t = tables(spark, [order("bad", delivered="2022-12-31 00:00:00"), order("ok")], items=[item("bad", 1), item("ok", 1)])
    stored = refresh(spark, t, scratch, score=False, quarantine=True)
    assert [r.order_id for r in stored.collect()] == ["ok"]
    rejected = warehouse.table(spark, scratch, "quarantine_orders").read().collect()
    assert [(r.order_id, r.reason) for r in rejected] == [("bad", "delivered_before_purchase")]


def test_delivery_before_purchase_warns_and_loads(spark, scratch, caplog):
    import logging

    t = tables(spark, [order("bad", delivered="2022-12-31 00:00:00"), order("ok")], items=[item("bad", 1), item("ok", 1)])
    with caplog.at_level(logging.WARNING, logger="ordertrail.operators.quality"):
        stored = refresh(spark, t, scratch, score=False)
    assert sorted(r.order_id for r in stored.collect()) == ["bad", "ok"]
    assert any("delivered before their purchase" in m for m in caplog.messages)


def test_stop_during_publish_does_not_block_the_next_run(spark, scratch):
    """A record folder without a record, as a stopped job leaves it."""
    import os

    store = VersionedTable(spark, scratch)
    store.commit(spark.range(3))
    os.makedirs(f"{scratch}/_commits/{1:012d}/_temporary")
    os.makedirs(f"{scratch}/_commits/{1:012d}-stopped/_temporary")
    again = VersionedTable(spark, scratch)
    again.commit(spark.range(5))
    assert VersionedTable(spark, scratch).read().count() == 5
