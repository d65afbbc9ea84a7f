"""Hand-built rows for each NULL rule, boundary and parsing decision."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertrail.functions import parse_wall_time, review_score_int, zip_prefix_int
from ordertrail.operators import quality, reports
from ordertrail.operators.delay_model import fit_delay_model
from ordertrail.operators.dimensions import dim_reviews
from ordertrail.operators.fact import fact_from_timeline
from ordertrail.operators.timeline import order_timeline
from tests.tables import LOAD, item, order, tables


def _fact(t):
    tl = order_timeline(t["shop_orders"], t["customers"])
    return fact_from_timeline(tl, t["order_items"], t["products"], t["category_translation"], t["sellers"])


def test_time_parsing_rejects_junk(spark):
    values = ["2022-01-01 10:00:00", "", "NULL", "n/a", "0000-00-00 00:00:00", "2023-02-30 10:00:00", "31/12/2022 10:00",
              "2022-01-01 24:00:00", "2022-01-01 10:00:60", " 2022-01-01 10:00:00", "2022-01-01 10:00:00\n", "2024-02-29 23:59:59"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "t string").select(parse_wall_time("t")).collect()]
    assert got == [dt.datetime(2022, 1, 1, 10)] + [None] * 10 + [dt.datetime(2024, 2, 29, 23, 59, 59)]


def test_zip_and_score_typing(spark):
    rows = spark.createDataFrame([("01310", "4.7"), ("xxxxx", "x"), ("1310-0", " 4"), ("", "5.0"), (None, None), ("99999999999", "-1.5")], "z string, s string")
    got = rows.select(zip_prefix_int("z"), review_score_int("s")).collect()
    assert [tuple(r) for r in got] == [(1310, 4), (None, None), (None, 4), (None, 5), (None, None), (None, -1)]


def test_lateness_boundaries(spark):
    rows = [order("on", delivered="2023-01-06 00:00:00"), order("late", delivered="2023-01-06 00:00:01"), order("open", status="shipped", delivered=None)]
    t = tables(spark, rows)
    got = {r.order_id: r.is_delayed for r in order_timeline(t["shop_orders"], t["customers"]).collect()}
    assert got == {"on": 0, "late": 1, "open": None}


def test_bridge_sums_per_seller_and_order_grain_counts_once(spark):
    t = tables(spark, [order("o1")], items=[item("o1", 1, freight=10.0), item("o1", 2, freight=5.0), item("o1", 3, seller="s2", freight=7.0)],
               sellers=[("s1", "1", "x", "BB", LOAD), ("s2", "2", "y", "CC", LOAD)])
    fact = {r.seller_id: r.freight_value for r in _fact(t).collect()}
    assert fact == {"s1": Decimal("15.00"), "s2": Decimal("7.00")}
    assert reports.delay_rate(order_timeline(t["shop_orders"], t["customers"])).first().rows == 1


def test_many_to_many_reviews(spark):
    reviews = [("r1", "o1", "5", None, None, "2023-01-07 00:00:00", None), ("r2", "o1", "3", None, None, "2023-01-07 00:00:00", None)]
    t = tables(spark, [order("o1")], items=[item("o1", 1), item("o1", 2, seller="s2")], reviews=reviews,
               sellers=[("s1", "1", "x", "BB", LOAD), ("s2", "2", "y", "CC", LOAD)])
    dims = dim_reviews(t["order_reviews"])
    assert reports.review_delay_pairs(_fact(t), dims).count() == 4
    r = reports.review_score_by_delay(order_timeline(t["shop_orders"], t["customers"]), dims).first()
    assert (r.delivery_status, r.reviews, r.orders, r.mean_score) == ("Delayed", 2, 1, 4.0)


def test_itemless_order_without_customer(spark):
    t = tables(spark, [order("o1", customer="nobody")])
    r = _fact(t).first()
    assert (r.seller_id, r.freight_value, r.route, r.customer_state) == ("UNKNOWN_SELLER", None, "UNKNOWN -> UNKNOWN", "UNKNOWN")
    assert reports.seller_bottlenecks(_fact(t), t["sellers"]).count() == 0


def test_null_customer_and_status_fillers(spark):
    t = tables(spark, [order("o1", customer=None, status=None)])
    r = order_timeline(t["shop_orders"], t["customers"]).first()
    assert (r.customer_id, r.order_status, r.customer_state) == ("UNKNOWN_CUSTOMER", "UNKNOWN", "UNKNOWN")


def test_primary_category_follows_lowest_line_even_if_untranslated(spark):
    t = tables(spark, [order("o1")], items=[item("o1", 2, product="p1"), item("o1", 1, product="p2")],
               products=[("p1", "cat_a", 1), ("p2", "cat_b", 1)], translation=[("cat_a", "Cat A"), ("cat_a", "Cat A")])
    assert _fact(t).first().primary_category is None


def test_newest_customer_load_wins(spark):
    later = dt.datetime(2024, 1, 1, 5)
    t = tables(spark, [order("o1")], customers=[("c1", "u1", "1", "x", "AA", LOAD), ("c1", "u1", "1", "x", None, later)])
    assert order_timeline(t["shop_orders"], t["customers"]).first().customer_state == "UNKNOWN"


def test_delivered_before_purchase_is_loaded_unless_quarantined(spark):
    bad = order("o1", delivered="2022-12-31 00:00:00")
    t = tables(spark, [bad, order("o2")])
    gate = quality.quality_gate(t["shop_orders"]).first()
    assert (gate.delivered_before_purchase, gate.passed) == (1, True)
    clean, rejected = quality.quarantine_split(t["shop_orders"])
    assert [r.order_id for r in clean.collect()] == ["o2"]
    assert [(r.order_id, r.reason) for r in rejected.collect()] == [("o1", "delivered_before_purchase")]


@pytest.mark.parametrize("ids,passed", [(["a", "a"], False), (["a", None], True), (["a", None, None], False)])
def test_duplicate_gate(spark, ids, passed):
    t = tables(spark, [order(i) for i in ids])
    assert quality.quality_gate(t["shop_orders"]).first().passed is passed
    if not passed:
        with pytest.raises(quality.QualityGateError):
            quality.enforce_gate(t["shop_orders"])


def test_missing_purchase_time_leaves_the_fact(spark):
    t = tables(spark, [order("o1", purchase="n/a"), order("o2")])
    assert [r.order_id for r in _fact(t).collect()] == ["o2"]


def test_seller_volume_threshold(spark):
    rows, items = [], []
    for s, n in (("s50", 50), ("s51", 51)):
        for i in range(n):
            oid = f"{s}-{i}"
            rows.append(order(oid))
            items.append(item(oid, 1, seller=s))
    sellers = [("s50", "1", "x", "BB", LOAD), ("s51", "1", "x", "BB", LOAD)]
    t = tables(spark, rows, items=items, sellers=sellers)
    got = reports.seller_bottlenecks(_fact(t), t["sellers"]).collect()
    assert [(r.seller_id, r.order_volume) for r in got] == [("s51", 51)]


def test_model_without_labels_scores_zero(spark):
    t = tables(spark, [order("o1", status="shipped", delivered=None), order("o2", status="canceled", delivered=None)])
    fact = _fact(t)
    model = fit_delay_model(fact)
    assert model.forest is None
    assert {r.predicted_delay_probability for r in model.score(fact).collect()} == {0.0}


def test_model_without_late_orders_scores_zero_for_delivered(spark):
    rows = [order(f"o{i}", delivered="2023-01-05 00:00:00") for i in range(5)] + [order("open", status="shipped", delivered=None)]
    fact = _fact(tables(spark, rows))
    got = {r.order_id: r.predicted_delay_probability for r in fit_delay_model(fact).score(fact).collect()}
    assert got.pop("open") is None and set(got.values()) == {0.0}


def test_model_fits_with_forty_states(spark):
    customers = [(f"c{i}", "u", "1", "x", f"S{i:02d}", LOAD) for i in range(40)]
    rows = [order(f"o{i}", customer=f"c{i}", delivered="2023-01-07 00:00:00" if i % 3 else "2023-01-05 00:00:00") for i in range(40)]
    fact = _fact(tables(spark, rows, customers=customers))
    model = fit_delay_model(fact)
    probs = [r.predicted_delay_probability for r in model.score(fact).collect()]
    assert model.forest is not None and all(0.0 <= p <= 1.0 for p in probs)
    coding = model.coding.where(F.col("feature") == "customer_state").count()
    assert coding == 40


def test_freight_mismatch_stops_the_load(spark):
    t = tables(spark, [order("o1")], items=[item("o1", 1, freight=3.5)])
    fact = _fact(t)
    ok = quality.enforce_freight(quality.freight_total_check(fact, t["order_items"], fact))
    assert ok["item_freight"] == Decimal("3.50")
    with pytest.raises(quality.FreightMismatchError):
        quality.enforce_freight(quality.freight_total_check(fact.withColumn("freight_value", F.lit(None).cast("decimal(18,2)")), t["order_items"], fact))


def test_named_filters(spark):
    from ordertrail.operators.filters import fill_sentinels, filter_positive, filter_status, project_columns, require_not_null, row_counts

    df = spark.createDataFrame([("a", "delivered", 1.0), (None, "canceled", -1.0), ("c", None, None)], "seller_id string, order_status string, d double")
    assert [r.seller_id for r in filter_status(df, ["delivered", "canceled"]).collect()] == ["a", None]
    assert [r.seller_id for r in filter_positive(df, "d").collect()] == ["a"]
    assert require_not_null(df, ["seller_id", "order_status"]).count() == 1
    filled = fill_sentinels(df).collect()
    assert [(r.seller_id, r.order_status) for r in filled] == [("a", "delivered"), ("UNKNOWN_SELLER", "canceled"), ("c", "UNKNOWN")]
    assert project_columns(df, ["d", "seller_id"]).columns == ["d", "seller_id"]
    assert tuple(row_counts(df, "seller_id").first()) == (3, 2)
