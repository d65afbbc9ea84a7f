"""Streams resume from their checkpoint and end equal to the batch jobs."""

import datetime as dt
from tests.tables import order, raw, tables


def _land(spark, landing, name, batches):
    for i, rows in enumerate(batches):
        raw(spark, name, rows).coalesce(1).write.parquet(f"{landing}/{name}-{i}.parquet")


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    from ordertrail.plans import jobs

    for name in ("shop_orders", "customers", "sellers", "order_reviews", "order_items", "products", "category_translation"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.late_delivery_alert_stream, jobs.order_stream_monthly_delay, jobs.seller_change_stream_upsert, jobs.review_stream_dedup):
        whole, parts = ({tuple(map(str, r)) for r in job(spark, folder).collect()} for folder in (sf0001, scratch))
        assert whole and whole == parts, job.__name__
