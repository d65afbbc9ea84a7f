"""Exports of changes keep a copy of the stored fact equal to it."""

import pytest

from ordertrail import schemas
from ordertrail.plans.refresh import build_fact
from ordertrail.sources import changes, versioned, warehouse
from tests.tables import item, order, tables


def store(spark, root, orders, items):
    fact = build_fact(tables(spark, orders, items=items)).select(*schemas.FACT_COLUMNS)
    warehouse.table(spark, root, warehouse.FACT).commit(fact, partition_by=["purchase_month"])


def apply(copy, sent):
    for r in sent.collect():
        row = r.asDict()
        key, change = (r.order_id, r.seller_id), row.pop("change")
        assert (key in copy) == (change != "insert")
        if change == "delete":
            assert {c for c, v in row.items() if v is not None} == {"order_id", "seller_id"}
            del copy[key]
        else:
            copy[key] = row


def stored(spark, root):
    return {(r.order_id, r.seller_id): r.asDict() for r in warehouse.Snapshot(spark, root).fact().select(*schemas.FACT_COLUMNS).collect()}


def test_a_copy_stays_equal_by_changes_alone(spark, scratch, monkeypatch):
    root, target, copy = f"{scratch}/warehouse", f"{scratch}/target", {}
    open_order = order("o2", delivered=None, status="shipped")
    store(spark, root, [order("o1"), open_order, order("o3"), order("o4", customer=None)], [item("o1", 1), item("o3", 1, freight=None)])
    apply(copy, changes.export_changes(spark, root, target))
    assert copy == stored(spark, root) and len(copy) == 4
    assert changes.export_changes(spark, root, target).isEmpty()

    # o1 gets a second seller, o2 arrives, o3 is gone, o4 stays, o5 is new in another month.
    later = order("o5", purchase="2023-02-01 10:00:00")
    store(spark, root, [order("o1"), order("o2"), order("o4", customer=None), later], [item("o1", 1), item("o1", 2, seller="s2")])
    shown = versioned.StateLog(spark, target).latest()
    with monkeypatch.context() as stop:
        stop.setattr(versioned.StateLog, "publish", lambda *args, **options: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            changes.export_changes(spark, root, target)
    assert versioned.StateLog(spark, target).latest() == shown
    sent = changes.export_changes(spark, root, target)
    assert sorted((r.order_id, r.seller_id, r.change) for r in sent.collect()) == [
        ("o1", "s2", "insert"), ("o2", "UNKNOWN_SELLER", "update"), ("o3", "s1", "delete"), ("o5", "UNKNOWN_SELLER", "insert")]
    apply(copy, sent)
    assert copy == stored(spark, root)


def test_months_in_the_same_files_are_not_read(spark, scratch):
    root, target = f"{scratch}/warehouse", f"{scratch}/target"
    both = [order("o1"), order("o2", purchase="2023-02-01 10:00:00")]
    store(spark, root, both, [item("o1", 1), item("o2", 1)])
    changes.export_changes(spark, root, target)
    old = warehouse.state_log(spark, root).latest()
    warehouse.overwrite_months(spark, root, build_fact(tables(spark, both, items=[item("o1", 1), item("o2", 1, freight=3.0)])), [202302])
    for df in changes._changed_folders(spark, root, old, warehouse.state_log(spark, root).latest()):
        assert [r.order_id for r in df.collect()] == ["o2"]
    assert [(r.order_id, r.change) for r in changes.export_changes(spark, root, target).collect()] == [("o2", "update")]
