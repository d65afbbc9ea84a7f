"""Reports over the stored warehouse equal the same reports over raw tables."""

import pytest
from pyspark.sql import functions as F

from ordertrail.plans import dashboard, jobs, summaries
from ordertrail.plans.refresh import build_fact, refresh
from ordertrail.sources import warehouse
from ordertrail.sources.raw import load_typed_tables
from tests import oracle
from tests.tables import item, order, tables


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    refresh(spark, load_typed_tables(spark, sf001), root, score=False)
    return root


@pytest.mark.parametrize("name", sorted(dashboard.FACT_REPORTS))
def test_stored_report_matches_raw_job(spark, sf001, stored, name):
    got = oracle.spark_rows(dashboard.stored_report(spark, stored, name))
    oracle.assert_same(got, oracle.spark_rows(getattr(jobs, name)(spark, sf001)), ordered=name == "worst_routes")


def test_bottlenecks_from_warehouse(spark, sf001, stored):
    got = oracle.spark_rows(dashboard.stored_seller_bottlenecks(spark, stored))
    oracle.assert_same(got, oracle.spark_rows(jobs.seller_bottlenecks(spark, sf001)), ordered=True)


def test_month_range_prunes_partitions(spark, stored):
    df = dashboard.stored_report(spark, stored, "route_monthly_delay", months=(202301, 202303))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "purchase_month" in plan
    assert {r.purchase_month for r in df.collect()} <= {202301, 202302, 202303}
    assert df.where(F.col("purchase_month") == 202302).count() > 0


def test_dashboard_equals_the_raw_jobs(spark, sf001, stored):
    got = {}
    for r in dashboard.dashboard_reports(spark, stored).collect():
        got.setdefault(r.report, {}).setdefault(r.item, {})[r.measure] = r.value
    assert len(got) == 11
    for name, items in got.items():
        df = getattr(jobs, name)(spark, sf001)
        key = None if name == "delay_rate" else df.columns[0]
        want = {str(r[key]) if key else "all": {c: None if r[c] is None else float(r[c]) for c in df.columns if c != key} for r in df.collect()}
        assert items.keys() == want.keys()
        for item, measures in want.items():
            assert items[item] == pytest.approx(measures), (name, item)


def test_periods_are_compared_side_by_side(spark, stored):
    def rows(df, *values):
        return {(r.report, r.item, r.measure): tuple(r[v] for v in values) for r in df.collect()}

    every = [r[0] for r in dashboard.stored_fact(spark, stored).select("purchase_month").distinct().collect()]
    whole = rows(dashboard.dashboard_reports(spark, stored), "value")
    same = rows(dashboard.compare_periods(spark, stored, every, every), "value", "previous_value")
    assert same.keys() == whole.keys() and all(same[k] == pytest.approx(whole[k] * 2) for k in whole)
    now, before = ([m for m in every if m // 100 == year] for year in (2023, 2022))
    got = rows(dashboard.compare_periods(spark, stored, now, before), "value", "previous_value")
    for place, months in enumerate((now, before)):
        alone = rows(dashboard.dashboard_reports(spark, stored, months), "value")
        assert {k: v[place] for k, v in got.items() if k in alone} == {k: pytest.approx(v[0]) for k, v in alone.items()}
        assert all(v[place] is None for k, v in got.items() if k not in alone)


def _values(df):
    return {(r.report, r.item, r.measure): r.value for r in df.collect()}


def test_summaries_add_up_to_the_dashboard(spark, stored):
    whole = _values(dashboard.dashboard_reports(spark, stored))
    assert _values(summaries.dashboard_from_summaries(spark, stored)) == pytest.approx(whole)
    assert len(summaries.update_summaries(spark, stored)) > 12 and summaries.update_summaries(spark, stored) == []
    assert _values(summaries.dashboard_from_summaries(spark, stored)) == pytest.approx(whole)
    months = [202302, 202303]
    assert _values(summaries.dashboard_from_summaries(spark, stored, months)) == pytest.approx(_values(dashboard.dashboard_reports(spark, stored, months)))


def test_only_changed_months_are_summarised_again(spark, scratch):
    days = {m: dict(purchase=f"2023-0{m}-01 10:00:00", approved=f"2023-0{m}-01 11:00:00") for m in (1, 2, 3)}
    t = tables(spark, [order(f"o{m}", **d) for m, d in days.items()], items=[item("o1", 1), item("o2", 1), item("o2", 2, seller="s2"), item("o3", 1)])
    refresh(spark, t, scratch, score=False)
    assert summaries.update_summaries(spark, scratch) == [202301, 202302, 202303]
    store = warehouse.table(spark, scratch, summaries.SUMMARY)
    before = store.partition_folders("purchase_month")
    warehouse.overwrite_months(spark, scratch, build_fact(t).withColumn("is_delayed", F.lit(0)), [202302])
    warehouse.overwrite_months(spark, scratch, build_fact(t).limit(0), [202303])
    want = _values(dashboard.dashboard_reports(spark, scratch))
    assert _values(summaries.dashboard_from_summaries(spark, scratch)) == pytest.approx(want)  # before the update too
    assert summaries.update_summaries(spark, scratch) == [202302]
    after = store.partition_folders("purchase_month")
    assert after.keys() == {202301, 202302} and after[202301] == before[202301] and after[202302] != before[202302]
    assert _values(summaries.dashboard_from_summaries(spark, scratch)) == pytest.approx(want)
